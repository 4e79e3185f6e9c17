"""Small made-up corpora for the tests of the training-data operators."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed=5, n=60):
    """Random texts over few words, with copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [w + x for w in ("al", "be", "Cé", "du", "e") for x in ("ra", "mo", "nix", "tt", "")]
    passages = [" ".join(rng.choices(words, k=50)) for _ in range(4)]
    texts = []
    for i in range(n):
        own = " ".join(rng.choices(words, k=rng.randint(1, 90)))
        texts.append(rng.choice([own, own, f"{own} {rng.choice(passages)} {own[:40]}", texts[-1] if texts else own]))
    odd = [None, "", " \t\n", "one", "a " * 300, "x" * 5000, "tab\there\x0bline\n\nline", "中文 \U0001f600 é", "0 0 0"]
    rows = [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", None, "s3")[i * i % 4], 7) for i, t in enumerate(texts + odd)]
    return [*rows, rows[0]]  # one row twice
