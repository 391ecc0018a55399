"""Fingerprints of texts that tell equal from edited ones and show where the edits are.

A fingerprint is a tree of hashes, written as text. Its leaves are the sentences of a text, or parts of
them where they are long; lines make paragraphs, and runs of paragraphs make sections. A section ends
at an empty line, or behind a paragraph that is chosen by its own hash, so that an edit doesn't move the
borders after it. Every node's hash covers its children's, and the root's covers the text.

Written form: the root's 64 hexadecimal digits, then each section behind a ``;``, in it each paragraph
behind a ``:``, in it eight digits for each leaf. Two fingerprints are compared from the root down:
equal roots mean equal texts, and equal branches are passed over.

Defined results: a NULL text counts as empty; an empty text has a root and no leaves; texts are read
whole, whatever their length; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.text import given

# Up to so many characters of a sentence are one leaf.
LONGEST_LEAF = 48
LEAF = rf"[^.!?]{{1,{LONGEST_LEAF}}}+[.!?\s]*+|[.!?\s]++"
# Digits kept of a leaf's hash, and of a root's.
LEAF_DIGITS, ROOT_DIGITS = 8, 64
# A paragraph ends its section if its hash starts with one of these, about one in four.
LAST_OF_SECTION = "^[0-3]"
TO_END = 2**30


def _sha(c: Column) -> Column:
    return F.sha2(c, 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""
    def paragraph(text: Column) -> Column:
        return given(F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)), _sha), lambda leaves: F.struct(
            _sha(F.array_join(leaves, "")).alias("hash"),
            F.array_join(F.transform(leaves, lambda h: F.substring(h, 1, LEAF_DIGITS)), "").alias("leaves")))

    def end(p: Column) -> Column:
        return F.when(p["hash"].rlike(LAST_OF_SECTION) | (p["leaves"] == ""), ";").otherwise("")

    def tree(paragraphs: Column) -> Column:
        hashes = F.array_join(F.transform(paragraphs, lambda p: F.concat(p["hash"], end(p))), "")
        written = F.array_join(F.transform(paragraphs, lambda p: F.concat(F.lit(":"), p["leaves"], end(p))), "")
        root = _sha(F.array_join(F.transform(F.split(hashes, ";"), _sha), ""))
        return F.concat(root, F.lit(";"), written)

    return given(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph), tree)


def root(mark: Column) -> Column:
    """The root of a fingerprint: equal for equal texts only."""
    return F.substring(mark, 1, ROOT_DIGITS)


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprints is the same, from 0 to 1: twice the number of common nodes by that
    of all, roots and distinct leaves counted. It is 1 for equal texts only."""
    def leaves(mark: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(
            F.substring(mark, ROOT_DIGITS + 1, TO_END), F.lit(f"[0-9a-f]{{{LEAF_DIGITS}}}"), F.lit(0)))

    shared = given(F.struct(leaves(a).alias("a"), leaves(b).alias("b")), lambda s: 2 * F.size(
        F.array_intersect(s["a"], s["b"])) / (F.size(s["a"]) + F.size(s["b"]) + 2))
    return F.when(root(a) == root(b), 1.0).otherwise(shared)


def _equal_from_start(a: Column, b: Column) -> Column:
    """How many first elements of two lists are equal."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def edited_part(a: Column, b: Column) -> Column:
    """Where ``b``'s text differs from ``a``'s: the numbers (from 0) of the ``first`` and the ``last``
    of its paragraphs that are in the way of equality; NULL for equal texts.

    Equal sections at the beginning are passed over as a whole. If paragraphs were only taken away,
    ``last`` is one less than ``first``, the paragraph that follows the gap.
    """
    def sections(mark: Column) -> Column:
        return F.split(F.substring(mark, ROOT_DIGITS + 2, TO_END), ";")

    def paragraphs(sections: Column) -> Column:
        return F.slice(F.split(F.array_join(sections, ""), ":"), 2, TO_END)

    def rest(items: Column, n: Column) -> Column:
        return F.slice(items, n + 1, F.lit(TO_END))

    def below(s: Column) -> Column:
        same = _equal_from_start(s["a"], s["b"])
        return given(F.struct(F.size(paragraphs(F.slice(s["b"], F.lit(1), same))).alias("before"),
                              paragraphs(rest(s["a"], same)).alias("a"), paragraphs(rest(s["b"], same)).alias("b")), span)

    def span(p: Column) -> Column:
        return given(_equal_from_start(p["a"], p["b"]), lambda same: F.struct(
            (p["before"] + same).alias("first"),
            (p["before"] + F.size(p["b"]) - 1 - _equal_from_start(
                F.reverse(rest(p["a"], same)), F.reverse(rest(p["b"], same)))).alias("last")))

    return F.when(root(a) != root(b), given(F.struct(sections(a).alias("a"), sections(b).alias("b")), below))
