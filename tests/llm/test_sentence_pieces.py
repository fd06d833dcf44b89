"""SentencePiece encoding against the library. All texts are made up for these tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from encore.llm.sentence_pieces import Normalizer, default_model, encode_documents

TEXTS = [
    None, "", " ", "Hello  world", "  a ", "▁", "▁▁x ▁", "½ ﬁ \x00 \n\tfoo", "日本語 😀😀 é", "<s> </s> <unk> <0x41>",
    "x" * 5_000, "a b " * 100_000, "a b " * 3, "a b " * 3,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return TEXTS + ["".join(rng.choices(" ▁ab\n\té日<s>/0x́ 😀'.,1", k=rng.randint(0, 40))) for _ in range(500)]


def test_encoding_matches_the_library(spark, texts):
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), default_model()).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        row, source = got[i], (text or "").encode()
        assert row.ids == want and row.decoded == library.decode(want)
        # The spans cover the source without gaps, and each piece spells its own, blanks aside.
        assert row.starts[0] == 0 and row.ends[-1] == len(source) and row.starts[1:] == row.ends[:-1]
        for id_, start, end in list(zip(want, row.starts, row.ends, strict=True))[:1_000]:
            piece = library.id_to_piece(id_)
            if not library.is_byte(id_) and not library.is_control(id_):
                assert piece.replace("▁", " ").strip() == source[start:end].decode().replace("▁", " ").strip()


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), default_model()).collect() == []


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("extra", [True, False])
@pytest.mark.parametrize("dummy", [True, False])
def test_normalisation_matches_the_library(rule, extra, dummy):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=dummy, escape_whitespaces=True, remove_extra_whitespaces=extra)
    own = Normalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    rng = random.Random(4)
    texts = ["".join(rng.choices("  ▁abｱﾞﾊﾟ\n\té日½ﬁ①Åȩ́ 　ŀ㌀ẞßΣ가가", k=rng.randint(0, 12))) for _ in range(500)]
    found = own.normalize(pa.array(texts))
    raw = found.data.tobytes()
    for i, text in enumerate(texts):
        begin, end = found.offsets[i : i + 2]
        assert raw[begin:end].decode() == library.normalize(text).replace("▁", " ")
        assert all(a <= b for a, b in zip(found.source[begin : end - 1], found.source[begin + 1 : end], strict=True))
