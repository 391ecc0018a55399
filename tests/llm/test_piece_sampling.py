"""Sampled segmentations: round trips, distinctness, and frequencies against the listed lattice."""

import math
import os
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import piece_sampling
from shoplens.llm.piece_sampling import MODEL, PieceModel, decode_segmentations, run_piece_sampling, sample_segmentations

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
with open(PATH, "rb") as f:
    PIECES = PieceModel(f.read())
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)


def listed(text):
    """All segmentations of a text of known characters with their probabilities."""
    ways = [[(b"", 1.0)]]
    for end in range(1, len(text) + 1):
        ways.append([(ids + p.to_bytes(4, "little"), w * math.exp(PIECES.log_weight[p])) for start in range(end)
                     if (p := PIECES.pieces.get(text[start:end])) for ids, w in ways[start]])
    total = sum(w for _, w in ways[-1])
    return {ids: w / total for ids, w in ways[-1]}


def test_samples_follow_the_lattice():
    chances = listed("▁the▁cat")
    runs = [PIECES.sample("the cat", 2, seed) for seed in range(6000)]
    first, both = Counter(r[0][0] for r in runs), Counter((r[0][0], r[1][0]) for r in runs)
    assert all(r[0][0] != r[1][0] for r in runs)
    for ids, p in sorted(chances.items(), key=lambda x: -x[1])[:6]:
        assert abs(first[ids] / 6000 - p) < 5 * math.sqrt(p / 6000) + 1e-3
        for other, q in sorted(chances.items(), key=lambda x: -x[1])[:4]:
            # Without replacement: the second is drawn from what the first leaves.
            if ids != other:
                r = p * q / (1 - p)
                assert abs(both[ids, other] / 6000 - r) < 5 * math.sqrt(r / 6000) + 1e-3
    assert math.isclose(math.exp(runs[0][0][1]), chances[runs[0][0][0]], rel_tol=1e-6)


def test_all_segmentations_of_a_short_text():
    found, chances = PIECES.sample("cat", 1000, 1), listed("▁cat")
    ids = {ids for ids, _, _ in found}
    assert ids == set(chances) and len(found) == len(ids) and min(chances.values()) < 1e-12
    assert all(inclusion == 0 for _, _, inclusion in found)


def test_pieces_across_marks_and_line_ends():
    for text in ("a_{b", "f(__c", "x ____ y"):
        found, chances = PIECES.sample(text, 10**6, 1), listed("▁" + text.replace(" ", "▁"))
        ids = {ids for ids, _, _ in found}
        assert ids == set(chances)
        assert b"".join(i.to_bytes(4, "little") for i in LIBRARY.encode(text)) in ids
    assert all(len(PIECES.words.findall(t)) == 1 for t in PIECES.pieces)


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\tabet_'.,é1"), st.characters(exclude_categories=["Cs"], exclude_characters="▁"))))
def test_round_trip(text):
    found = PIECES.sample(text, 4, 7)
    assert len({ids for ids, _, _ in found}) == len(found) > 0
    for ids, _, inclusion in found:
        ids = memoryview(ids).cast("i").tolist()
        assert PIECES.decode(ids) == text == LIBRARY.decode(ids)
        assert inclusion <= 0


def test_whole_table(spark):
    texts = [None, "", " ", "Hello world", "Hello world", "a" * 100000, "word " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_segmentations(sample_segmentations(docs, PATH), PATH).collect()
    assert all(r["decoded"] == texts[r["doc_id"]] for r in rows)
    assert Counter(r["doc_id"] for r in rows) == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2}
    again = sample_segmentations(docs.repartition(3), PATH).collect()
    assert sorted((r["doc_id"], r["sample"], r["ids"]) for r in rows) == sorted((r["doc_id"], r["sample"], r["ids"]) for r in again)
    assert sample_segmentations(docs.limit(0), PATH).count() == 0


def test_job_decodes_every_sample(spark, scratch):
    texts = ["Hello  world\r\n", "", "x_{i} = __name__;\r", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = run_piece_sampling(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2} and all(r["exact"] for r in rows)
    hashes = {r["doc_id"]: r["h"] for r in spark.read.parquet(f"{scratch}/documents.parquet").selectExpr("doc_id", "xxhash64(text) h").collect()}
    assert all(r["decoded_hash"] == hashes[r["doc_id"]] for r in rows)


def test_samples_do_not_depend_on_the_texts_drawn_with_them(monkeypatch):
    texts = ["Hello world, hello", "", "x_{i} = __name__;\r", "the cat sat on the mat " * 20]
    monkeypatch.setattr(piece_sampling, "DRAWN_CHARACTERS", 30)
    assert PIECES.sample_all(texts, 3, [5, 6, 7, 8]) == [PIECES.sample(t, 3, s) for t, s in zip(texts, [5, 6, 7, 8], strict=True)]
