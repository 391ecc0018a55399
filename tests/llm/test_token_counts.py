"""Token counts against the tokenizers library."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.token_counts import VOCABULARY, MergeCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
TEXTS = ["", " ", "Hello world's  end\n\n  x", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|>", "aaaaaaaaaaaaa",
         "été 中文字 🙂🙂 ١٢٣", "\x1c\x85  　a", "1234567890 !!!??? --- ==", "ab" * 30000, "\t\t\n \r\n"]


LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as f:
    COUNTER = MergeCounter(f.read())


def test_whole_table(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string, n_tokens int")
    rows = {r["doc_id"]: r for r in count_tokens(docs, PATH).collect()}
    for i, t in enumerate(TEXTS):
        n = len(LIBRARY.encode(t, add_special_tokens=False).ids)
        assert (rows[i]["n_tokens"], rows[i]["n_bytes"], rows[i]["over_limit"]) == (n, len(t.encode()), n > 1024), t[:50]
    assert rows[len(TEXTS)]["n_tokens"] == rows[len(TEXTS)]["n_bytes"] == 0
    assert count_tokens(docs.limit(0), PATH).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \nabeinrst'1.,é"), st.characters(codec="utf-8", exclude_categories=["Cn"]))))
def test_any_text(text):
    assert COUNTER.count(text) == len(LIBRARY.encode(text, add_special_tokens=False).ids)
