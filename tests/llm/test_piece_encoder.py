import os
import random

import numpy as np

from nbflow.llm.token_files import TOKENIZER_FILE, PieceEncoder


def test_ids_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    # Made-up texts with names of special tokens, uneven spaces and line ends.
    parts = [" ", "  ", "\n", " \n", "\t", "<|endoftext|>", "<|endoftext|", "é", "it's", "42", "中文", "\U0001f600", "\x00"]
    parts += ["".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(60)]
    texts = ["", " ", "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [" ".join(rng.choices(parts[7:], k=rng.randint(1, 30))) for _ in range(400)]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for remembered in (400_000, 50):  # the second forgets pieces all the time
        encoder = PieceEncoder(path, remembered)
        found = []
        for at in range(0, len(texts), 40):
            ids, counts = encoder.encode(texts[at : at + 40])
            found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == want
