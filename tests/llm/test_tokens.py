"""Token ids and counts equal those of the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from conftest import data_root

from quarry.llm.token_counts import SegmentCounter, count_tokens
from quarry.llm.token_ids import ChunkEncoder, encode

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Awkward texts made up for the test.
ODD = [
    "", " ", "  ", "a ", " a", "a  b", "\n", "x\n\ny\t z ", "<|ENDOFTEXT|> I\u0307 <|endoftext|> a<|startoftext|>b", "<s> </s> <unk>",
    "é ́ é", "　wide blank line", "\x00nul \x1c\x1d", "ΑΣ ΑΣΑ İ", "日本語のテキスト" * 50, "🙂👩‍👩‍👧 ok",
    "a" * 5000, "ab" * 3000 + " " + "7" * 500, "word " * 4000, "it's they'RE don't", " " * 3000 + "end",
]


def texts() -> list[str]:
    path = f"{data_root()}/sf0.001/documents.parquet"
    return ODD + [t for (t,) in duckdb.sql(f"SELECT text FROM read_parquet('{path}')").fetchall() if t]


def test_ids_and_decoded_text_equal_the_tokenizer():
    encoder = ChunkEncoder(WORDS)
    for text in texts() * 2:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        ids = encoder.ids(text.encode())
        assert encoder.listed(ids) == want, text[:80]
        assert encoder.decoded(ids) == encoder.tokenizer.decode(want, skip_special_tokens=False), text[:80]


def test_one_encoder_over_many_documents_in_two_orders():
    """What an encoder remembers from one document must not change the ids of another."""
    path = f"{data_root()}/sf0.1/documents.parquet"
    texts = [t for (t,) in duckdb.sql(f"SELECT text FROM read_parquet('{path}') WHERE text IS NOT NULL ORDER BY doc_id").fetchall()]
    encoder = ChunkEncoder(WORDS)
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    wrong = [k for k, t in enumerate(texts) if encoder.listed(encoder.ids(t.encode())) != want[k]]
    again = ChunkEncoder(WORDS)
    wrong += [k for k in reversed(range(len(texts))) if again.listed(again.ids(texts[k].encode())) != want[k]]
    assert wrong == []


def test_words_at_a_join_are_told_apart():
    # Made-up texts: the first word of one window is the last of another.
    encoder = ChunkEncoder(WORDS)
    for parts in ((b"", b"good", b"morning"), (b"good", b"morning", b""), (b"good", b"morning", b"all"), (b"", b"good", b"morning")):
        assert encoder._across(*parts) == encoder._whole([parts[1]])[0]


def test_counts_of_texts_that_hold_the_blank_mark():
    # Made-up texts of a few characters, the model's mark for a blank among them.
    draw = random.Random(1)
    made = ["".join(draw.choice("▁ ab\n.") for _ in range(draw.randint(0, 12))) for _ in range(20_000)]
    counter = SegmentCounter(PIECES)
    assert counter.counts(made) == [len(ids) for ids in counter.model.encode(made)]


@pytest.mark.parametrize("batch", [1 << 20, 50])
def test_counts_equal_the_model(monkeypatch, batch):
    monkeypatch.setattr("quarry.llm.token_counts.BATCH", batch)
    counter = SegmentCounter(PIECES)
    found = counter.counts(texts())
    assert found == [len(counter.model.encode(t)) for t in texts()]


def test_tables_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, None, 5), (1, None, 5), (None, "one two", None), (3, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    assert sorted(r[2] for r in count_tokens(docs, PIECES).collect()) == [0, 0, 0, 2]
    assert sorted((r["n_tokens"], r["decoded"]) for r in encode(docs, WORDS).collect())[-1] == (2, "one</w> two</w>")
    for job, path in ((count_tokens, PIECES), (encode, WORDS)):
        assert job(docs.limit(0), path).collect() == []
