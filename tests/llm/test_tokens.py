"""Token ids: equal to the tokenizer libraries', and whole after a trip through files.

Texts are made up for the tests.
"""

import io
import random

import numpy as np
import pyarrow as pa
import pytest

from tradeflows.llm.jobs import tokenizer_file
from tradeflows.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tradeflows.llm.token_files import EliasFano, TokenFile, read_tokens, write_token_file, write_tokens

TEXTS = [
    None, "", " ", "a", "  two  blanks ", "tabs\tand\n\nlines \n end\n", "it's John's, isn't it?", "$$$ 12,345.67!!",
    "straße übergröße ¿qué? naïve", "漢字 かな 🙂 emoji", "x" * 5000, "ab" * 4000 + " " * 300, "\x1c\x85 odd blanks　",
    *("".join(random.Random(k).choices("abe THEth'.,\n\t 0é漢", k=200)) for k in range(60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * k, text, k) for k, text in enumerate(TEXTS)], "doc_id long, text string, ids int")


def test_pieces_equal_the_library_and_decode_to_the_text(spark, docs):
    import sentencepiece

    content = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    encoded = docs.select("doc_id", encode_pieces(content)("text").alias("found"))
    rows = sorted(encoded.select("doc_id", "found", decode_pieces(content)("found").alias("back")).collect())
    for row, text in zip(rows, TEXTS, strict=True):
        assert row.found == library.encode(text or "")
        assert row.back == (text or "")


def test_many_lists_of_ids_decode_like_single_ones():
    model = PieceModel(tokenizer_file("piece_bpe_32k.model"))
    byte = model.byte_ids[0xC3]  # begins a letter of two bytes, so alone it is no text
    lists = [[1], None, [], *(np.frombuffer(model.encode(text or ""), "<i4").tolist() for text in TEXTS)]
    for ids in (lists, [*lists, [byte]]):
        expected = [None if row is None else model.decode(row) for row in ids]
        assert model.decode_all(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == expected
        assert model.decode_all(pa.array(ids, pa.list_(pa.int32())).slice(2)).to_pylist() == expected[2:]


def test_long_text_is_committed_in_a_window():
    model = PieceModel(tokenizer_file("piece_bpe_32k.model"))
    text = "international" * 2000
    assert b"".join(model.contents[k] for k in model.segment(text)).decode() == text


def test_elias_fano_select():
    draw = np.random.default_rng(1)
    for size, most in ((1, 1), (1, 10**12), (700, 3), (3000, 10**9), (600, 600)):
        values = np.sort(draw.integers(0, most, size))
        index = EliasFano.encode(values)
        assert index.values().tolist() == values.tolist()
        assert [index.select(k) for k in range(size)] == values.tolist()


def test_token_file_gives_each_document():
    documents = [(k, np.arange(k % 7, dtype="<u2")) for k in range(600)]
    out = io.BytesIO()
    assert write_token_file(out, ((k, ids.tobytes()) for k, ids in documents), 2)[0] == 600
    tokens = TokenFile(out.getvalue())
    assert len(tokens) == 600
    assert all(tokens.document(k).tolist() == ids.tolist() for k, ids in documents)


def test_stored_tokens_equal_the_library(spark, docs, scratch):
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json").decode()
    tokenizer, start = Tokenizer.from_str(content), 0
    folder = f"{scratch}/tokens é 1"
    rows = sorted(read_tokens(write_tokens(docs, folder, content, 2), folder).collect())
    for row, text in zip(rows, TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.start == start
        start += len(ids)
    empty = write_tokens(docs.where("doc_id < 0"), f"{scratch}/none", content, 2)
    assert read_tokens(empty, f"{scratch}/none").count() == 0
