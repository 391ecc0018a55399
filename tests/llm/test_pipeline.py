"""The corpus pipeline from documents to token ids."""

import corpus_pipeline


def test_stages_keep_what_they_should(spark):
    prose = lambda k: "\n".join(" ".join(f"{a}{i}{'abcdefg'[k]}" for i in range(40)) for a in ("al", "be"))
    # Made-up documents: ordinary ones, a near copy, a copy, junk and an empty one.
    rows = [(i, prose(i), "en", f"s{i % 2}", 0) for i in range(5)]
    rows += [(10, prose(0).replace("\n", " more\n"), "en", "s0", 0), (11, prose(1), "en", "s1", 0), (12, "### " * 50, "en", "s0", 0),
             (13, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "").checkpoint()
        left[name] = sorted(r["doc_id"] for r in out.select("doc_id").collect())
        if name != "piece sampling":
            assert out.columns == docs.columns
        docs = out
    assert left["quality rules"] == [0, 1, 2, 3, 4, 10, 11]
    # Document 11 repeats passages only, so nothing of it is left; 10 has a word more in
    # the middle of 0, so that no passage of 50 words is repeated.
    assert left["line dedup"] == [0, 1, 2, 3, 4, 10]
    assert left["near-duplicate removal"] == [0, 1, 2, 3, 4]
    assert set(left["piece sampling"]) == set(left["source mixing"])
