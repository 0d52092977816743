"""Document fingerprints from a Merkle tree over paragraphs and sections.

Lines are paragraphs, blank lines end sections. A paragraph is cut into leaves of a few words, after words chosen
by their hash, so that leaves fall into step again after an inserted word. A leaf's node is the hash of its text,
every other node that of its children's nodes. Equal roots mean equal texts; between two trees, branches that differ
lead to the edits, and the share of leaves in common tells how alike the texts are. All of it is built from Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF_WORDS = 4  # on average
SAMPLE = 64
_ROOT = 64  # hex digits
_CUT = "\0|"  # cannot stand in a text whose zero characters are followed by a dot


def _parent(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def paragraph_leaves(paragraph: Column) -> Column:
    """array<string>: the nodes of a paragraph's leaves, which together hold all of its characters."""
    words = F.regexp_extract_all(F.replace(paragraph, F.lit("\0"), F.lit("\0.")), F.lit(r"\S+\s*|\s+"), F.lit(0))
    ended = F.transform(words, lambda w: F.when(F.xxhash64(w) % LEAF_WORDS == 0, F.concat(w, F.lit(_CUT))).otherwise(w))
    return F.transform(F.split(F.array_join(ended, ""), r"\x00\|"), lambda leaf: F.sha2(leaf, 256))


def section_tree(text: Column) -> Column:
    """array<struct<node, paragraphs: array<struct<node, leaves: array<string>>>>>: the sections in order."""

    def paragraph(line: Column) -> Column:
        return F.transform(F.array(paragraph_leaves(line)), lambda leaves: F.struct(_parent(leaves).alias("node"), leaves.alias("leaves")))[0]

    def section(part: Column) -> Column:
        paragraphs = F.array(F.transform(F.split(part, "\n"), paragraph))
        return F.transform(paragraphs, lambda p: F.struct(_parent(p["node"]).alias("node"), p.alias("paragraphs")))[0]

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)


def root(tree: Column) -> Column:
    return _parent(tree["node"])


def fingerprint(text: Column) -> Column:
    """The tree's root, and beside it the SAMPLE smallest of its leaves' nodes, shortened to 8 hex digits.

    A null text is an empty one. The string's length is bounded, however long the text.
    """

    def digest(tree: Column) -> Column:
        leaves = F.flatten(F.transform(tree, lambda s: F.flatten(s["paragraphs"]["leaves"])))
        leaves = F.array_remove(leaves, F.sha2(F.lit(""), 256))
        sample = F.slice(F.sort_array(F.array_distinct(F.transform(leaves, lambda h: F.substring(h, 1, 8)))), 1, SAMPLE)
        return F.concat_ws(":", root(tree), F.array_join(sample, ""))

    # The array of one tree gives it a name, so that it is computed once.
    return F.transform(F.array(section_tree(text)), digest)[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of leaves that two fingerprinted texts' trees have in common, 0 to 1; 1 for equal roots only."""
    sample = lambda f: F.regexp_extract_all(F.substring(f, _ROOT + 2, 8 * SAMPLE), F.lit("[0-9a-f]{8}"), F.lit(0))
    both = F.slice(F.array_sort(F.array_union(sample(a), sample(b))), 1, SAMPLE)
    shared = F.size(F.array_intersect(F.array_intersect(sample(a), sample(b)), both))
    dice = 2 * shared / F.greatest(F.size(both) + shared, F.lit(1))
    return F.when(a == b, 1.0).otherwise(F.least(dice, F.lit(0.999)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """docs with `fingerprint`; rows stay as they are, and a column of that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def changed_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """(doc_id, section, paragraph): where two versions of documents differ, counted from 0.

    Only sections whose nodes differ are opened. A document or paragraph that one side lacks counts
    as changed. Each side has one row per doc_id; rows without one are left out.
    """
    nodes = lambda text: F.transform(section_tree(text), lambda s: F.struct(s["node"].alias("node"), s["paragraphs"]["node"].alias("paragraphs")))
    tree = lambda docs, name: docs.where("doc_id is not null").select("doc_id", nodes(F.col("text")).alias(name))
    both = tree(before, "old").join(tree(after, "new"), "doc_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    longest = lambda a, b: F.greatest(F.coalesce(F.size(a), F.lit(0)), F.coalesce(F.size(b), F.lit(0)), F.lit(1))
    sections = both.select("doc_id", "old", "new", F.explode(F.sequence(F.lit(0), longest(F.col("old"), F.col("new")) - 1)).alias("section"))
    sections = sections.select("doc_id", "section", F.get("old", "section").alias("old"), F.get("new", "section").alias("new"))
    sections = sections.where(~F.col("old.node").eqNullSafe(F.col("new.node")))
    old, new = F.col("old.paragraphs"), F.col("new.paragraphs")
    paragraphs = sections.select("doc_id", "section", old.alias("old"), new.alias("new"), F.explode(F.sequence(F.lit(0), longest(old, new) - 1)).alias("paragraph"))
    return paragraphs.where(~F.get("old", "paragraph").eqNullSafe(F.get("new", "paragraph"))).select("doc_id", "section", "paragraph")
