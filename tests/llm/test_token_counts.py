import os

from rows import DOCUMENT, documents

from nbflow.llm.token_counts import MODEL_FILE, PreTokenizer, count_tokens


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def library_counts(rows):
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_file=model_path()).encode
    return sorted((str(r[0]), len((r[1] or "").encode()), len(encode(r[1] or ""))) for r in rows)


# Made-up texts that are hard to cut: names of special tokens, white space of
# all kinds, characters without a piece, and one very long word.
ODD = ["<s>a</s><unk>", "  two  spaces ", "▁ ▁a", "a\x00b\r\n\t", "12345 3.14", "﻿x y", "\U0001f600" * 9,
       "中文字符没有空格" * 50, "ab" * 150_000, "word " * 60_000]


def test_counts_equal_the_library(spark):
    rows = documents() + [(None if i % 3 == 0 else 900 + i, t, None, None, 0) for i, t in enumerate(ODD)]
    table = spark.createDataFrame(rows, DOCUMENT.replace("n_chars", "row"))
    for frequent in (100_000, 5):
        found = count_tokens(table, model_path(), frequent).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == library_counts(rows)


def test_pre_tokens_make_up_the_text():
    cut = PreTokenizer(model_path())
    pieces, counts = cut.split(["one two", "", " x"])
    assert "".join(pieces) == "▁one▁two▁▁x"
    assert counts.tolist()[1] == 0 and sum(counts) == len(pieces)


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], DOCUMENT), model_path()).collect() == []
