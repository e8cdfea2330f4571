import uuid
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendhouse.llm import tokens
from lendhouse.llm.tokens import EliasFano
from lendhouse.sources.store import shared_work_dir

TEXTS = ["the thing", None, "", " ", "  the  end ", "a\n\n the\t x ", "in the 　 air", "it's the 42nd!  \n", "é\U0001f600 the",
         "the " * 30_000, "<end> is plain text", "a  b   c    d", "trailing   ", "the <|endoftext|> thing", "a<|endoftext|>"]


@given(st.lists(st.integers(0, 1 << 40), max_size=300).map(sorted))
def test_boundaries_survive_a_round_trip(values):
    read = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert read.values().tolist() == values
    assert [read.select(i) for i in range(len(values))] == values


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert len(EliasFano.encode(ends).to_bytes()) < 10_000 * 13 / 8


@given(st.text(alphabet="the a\n\t  é'1.", max_size=40))
def test_pieces_encode_like_whole_texts(tokenizer, text):
    whole = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.encoder(tokenizer).encode(text), "<u2").tolist() == whole


def test_added_tokens_in_a_text_keep_their_own_id(tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    for text in ("the <|endoftext|> thing", "<|endoftext|>", "a<|endoftext|><|endoftext|>  the"):
        ids = np.frombuffer(tokens.encoder(tokenizer).encode(text), "<u2").tolist()
        assert whole.token_to_id("<|endoftext|>") in ids
        assert ids == whole.encode(text, add_special_tokens=False).ids


def expected(tokenizer, rows):
    coder, start, out = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in rows:
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_shards_give_back_every_document(spark, tokenizer):
    rows = [(i * 3, t) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows[::-1]], "doc_id long, text string, shard long").repartition(5)
    for size in (1 << 20, 50):
        path = shared_work_dir(spark, f"shards-{uuid.uuid4().hex}")
        tokens.write_shards(docs, path, tokenizer, block_tokens=size)
        found = sorted(tuple(r) for r in tokens.read_shards(spark, path).collect())
        assert found == expected(tokenizer, rows)


def test_repeated_and_null_ids_and_an_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([(1, "the"), (1, "the"), (None, "a"), (0, None)], "doc_id long, text string")
    path = shared_work_dir(spark, "shards")
    tokens.write_shards(docs, path, tokenizer)
    found = sorted(tokens.read_shards(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (0, 2, 1), (1, 3, 2), (1, 5, 2)]
    path = shared_work_dir(spark, "shards")
    tokens.write_shards(docs.limit(0), path, tokenizer)
    assert tokens.read_shards(spark, path).count() == 0
