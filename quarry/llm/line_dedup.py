"""Removal of repeated line runs, from ranks of each document's line runs.

Prefix doubling ranks all runs of 1, 2, 4, ... lines: a run's rank follows from the ranks of its halves,
and only runs whose halves both repeat go on to the next step. Two of these ranks that overlap identify a run
of any length between. A repeated run is the union of the shortest runs in it that hold enough characters,
taken forwards and backwards from each of its lines, so only those are compared, however long the run is.
Every step aggregates before it joins, so a line that a third of the corpus shares stays one group row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_DOC = ["_id", "_mark"]


def _repeated(runs: DataFrame) -> DataFrame:
    """The runs whose rank occurs more than once, with ``later`` for all but the first of each rank."""
    place = F.struct("_id", "_mark", "pos")
    # Stored first, so that adaptive execution can split a rank with very many runs in the join.
    groups = cut_lineage(runs.groupBy("rank").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n"))
    return cut_lineage(runs.join(groups, "rank").withColumn("later", place != F.col("first")).drop("first"))


def _shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """``_id, _mark, pos, n``: the shortest runs of ``n`` > 1 neighbours that hold ``min_chars``, from each line on and back."""
    gap = F.col("pos") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("pos"))
    together = Window.partitionBy(*_DOC, "gap")
    placed = lines.select(*_DOC, "pos", "chars", gap.alias("gap")).withColumn("end", F.sum("chars").over(together.orderBy("pos"))).withColumn("start", F.expr("end - chars"))
    # No line is empty, so the characters before a line grow with its position.
    ahead, back = together.orderBy("start").rangeBetween(0, min_chars - 1), together.orderBy("end").rangeBetween(1 - min_chars, 0)
    reach = placed.select(
        *_DOC, "pos", "chars", F.max("pos").over(ahead).alias("last"), (F.max("end").over(ahead) - F.col("start")).alias("held_ahead"),
        F.min("pos").over(back).alias("first"), (F.col("end") - F.min("start").over(back)).alias("held_back"))
    forwards = reach.where(F.col("held_ahead") >= min_chars).select(*_DOC, "pos", F.expr("last - pos + 1").alias("n"))
    # If it falls short without its last line, it is also the shortest one from its first line on.
    backwards = reach.where(F.col("held_back") - F.col("chars") >= min_chars).select(*_DOC, F.col("first").alias("pos"), F.expr("pos - first + 1").alias("n"))
    return forwards.union(backwards).where("n > 1")


def repeated_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """``_id, _mark, line``: the lines (numbered from 0) that lie in a later copy of a repeated run.

    A run counts if all its lines together hold ``min_chars`` characters. Blank lines are skipped.
    The first copy is that of the smallest ``doc_id`` (NULL before all), then of the first line.
    """
    min_chars = max(min_chars, 1)
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("words")))
    split = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_mark"), F.posexplode(F.filter(numbered, lambda s: s["words"] != ""))).select(
        *_DOC, "pos", "col.line", F.length("col.words").alias("chars"), F.unhex(F.md5("col.words")).alias("rank"))
    lines = tied = _repeated(split).dropDuplicates([*_DOC, "pos"])  # rows with equal id and text are one document
    gone = lines.where(F.col("later") & (F.col("chars") >= min_chars)).select(*_DOC, "pos")
    runs = cut_lineage(_shortest_runs(lines, min_chars))
    longest, width = runs.agg(F.max("n")).first()[0] or 1, 1
    while 2 * width <= longest:
        same = F.expr(f"l._id <=> r._id and l._mark = r._mark and l.pos + {width} = r.pos")
        pairs = tied.alias("l").join(tied.alias("r"), same).select("l._id", "l._mark", "l.pos", F.unhex(F.md5(F.concat("l.rank", "r.rank"))).alias("rank"))
        tied, width = _repeated(pairs), 2 * width
        begins = F.expr("s._id <=> l._id and s._mark = l._mark and s.pos = l.pos")
        ends = F.expr(f"s._id <=> r._id and s._mark = r._mark and s.pos + s.n - {width} = r.pos")
        ranked = runs.where(F.col("n").between(width, 2 * width - 1)).alias("s").join(tied.alias("l"), begins).join(tied.alias("r"), ends).select(
            "s._id", "s._mark", "s.pos", "s.n", F.unhex(F.md5(F.concat("l.rank", "r.rank", F.col("s.n").cast("string").cast("binary")))).alias("rank"))
        gone = gone.union(_repeated(ranked).where("later").select(*_DOC, F.explode(F.expr("sequence(pos, pos + n - 1)")).alias("pos")))
    gone = gone.distinct().alias("g")
    return lines.alias("l").join(gone, F.expr("l._id <=> g._id and l._mark = g._mark and l.pos = g.pos")).select("l._id", "l._mark", "l.line")


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose bits are set in ``gone``, 64 lines to a number."""
    bit = lambda i: F.getbit(F.coalesce(F.get(gone, F.floor(i / 64).cast("int")), F.lit(0).cast("bigint")), i % 64)
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: bit(i) == 0), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without later copies of repeated line runs, and with
    ``n_removed_lines``. Texts without such lines, NULL and empty ones included, stay as they are."""
    found = repeated_lines(docs, min_chars)
    words = found.groupBy(*_DOC, F.floor(F.col("line") / 64).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"), F.count("*").alias("n"))
    masks = words.groupBy(*_DOC).agg(F.map_from_entries(F.collect_list(F.struct("at", "bits"))).alias("words"), F.max("at").alias("last"), F.sum("n").alias("_n")).select(
        *_DOC, "_n", F.transform(F.sequence(F.lit(0), "last"), lambda i: F.coalesce(F.try_element_at("words", i), F.lit(0).cast("bigint"))).alias("_gone"))
    kept = docs.alias("d").join(masks.alias("m"), F.expr("d.doc_id <=> m._id and xxhash64(d.text) = m._mark"), "left")
    text = F.when(F.col("m._n").isNull(), F.col("d.text")).otherwise(_without(F.col("d.text"), F.col("m._gone")))
    columns = [text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if c != "n_removed_lines"]
    return kept.select(*columns, F.coalesce("m._n", F.lit(0)).cast("bigint").alias("n_removed_lines"))
