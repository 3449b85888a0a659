"""Removal of passages that repeat across documents, by winnowing over short lines.

Texts are cut into lines of about three words at places that the words decide: a
line starts where a word's hash is less than those of both neighbours, and at a
word that is said again.  Equal passages thus have equal lines, wherever they were
pasted.  Of every few neighbouring lines, the one with the least hash is chosen,
and the run of words from there on is a fingerprint.  Places with the same
fingerprint are joined with the first of them, those that follow each other are
put together and extended to both sides word by word, and what has an earlier copy
is deleted if it is long enough.

All steps are Spark's own operations on columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.llm.texts import read_documents, saved

BLANKS = " \t\r\n\f\v"
UNSPACED = r"[\u2E80-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u3001\u3002\uFF01\uFF0C\uFF1A\uFF1B\uFF1F]]"
"""Scripts without spaces between words, where each character counts as a word; the range tells most others at once."""
LEAST_WORDS = 30
"""Words of a repeated passage that is deleted."""
RUN = 16
"""Words that a fingerprint covers."""
WINDOW = 4
"""Neighbouring lines of which one begins a fingerprint.

Equal passages have one in common if WINDOW lines start in them before the last RUN words.
Lines of twice the usual length are rare, so 50 words have plenty and 30 mostly have enough.
"""

_PLACE = (1 << 31) - 1
_NO_START = (1 << 63) - 1  # hashes with places stay below 1 << 62


def _unspaced(text: Column) -> Column:
    return (F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED)


def _pieces(text: Column) -> Column:
    """Words with the blank behind each; two blanks in a row have an empty word between them."""
    blank = r"[ \t\r\n\f\x0B]"
    return F.when(_unspaced(text), F.split(text, f"(?<={blank}|{UNSPACED})", -1)).otherwise(F.split(text, f"(?<={blank})", -1))


def _spaced(text: Column) -> Column:
    """The text with a space for each blank; most have none of the rarer blanks and aren't rewritten for each."""

    def replaced(blanks: str) -> Column:
        return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), blanks, text)

    rare = reduce(Column.__or__, (F.contains(text, F.lit(blank)) for blank in "\t\r\f\v"))
    return F.when(rare, replaced(BLANKS[1:])).otherwise(replaced("\n"))


def _hashes(text: Column) -> Column:
    """Hashes of the same words without blanks, by way of a plain split where that will do."""
    unspaced = F.transform(_pieces(text), lambda w: F.hash(F.btrim(w, F.lit(BLANKS))))
    return F.when(_unspaced(text), unspaced).otherwise(F.transform(F.split(_spaced(text), " ", -1), lambda w: F.hash(w)))


def _with(frame: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column whose values are computed once for each row.

    The generator keeps Spark from copying the expression into every place that
    uses the column, where a lambda function would compute it for each element.
    """
    return frame.select("*", F.inline(F.array(F.struct(column.alias(name)))))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text: hash and number of the first word.

    ``back`` is set where the fingerprint before is the same, as in text that
    goes round in circles: so many words earlier stands the same.
    """

    def place(x: Column) -> Column:
        return x.bitwiseAND(_PLACE).cast("int")

    def starts_line(x: Column, i: Column) -> Column:
        before = F.get("hashes", i - 1)
        return (x <= before) & ((x <= F.get("hashes", i + 1)) | (x == before))

    def fingerprint(start: Column) -> Column:
        return F.xxhash64(*(F.get("hashes", start + k) for k in range(RUN)))

    rows = _with(docs, "hashes", _hashes(F.col("text"))).select("doc_id", "row", "hashes").where(F.size("hashes") >= RUN)
    starts = F.transform(F.slice("hashes", F.lit(1), F.size("hashes") - (RUN - 1)), lambda x, i: F.when(starts_line(x, i), F.shiftleft(x.cast("long"), 31) + i).otherwise(_NO_START))
    rows = _with(rows, "least1", F.array_remove(starts, _NO_START))
    size = 1
    while size < WINDOW:
        step, own = min(size, WINDOW - size), f"least{size}"
        size += step
        rows = _with(rows, f"least{size}", F.transform(own, lambda x, i: F.least(x, F.get(own, i + step)))).drop(own)
    rows = _with(rows, "least", F.slice(f"least{size}", F.lit(1), F.greatest(F.lit(1), F.size(f"least{size}") - (WINDOW - 1)))).drop(f"least{size}")
    rows = _with(rows, "chosen", F.filter("least", lambda x, i: (i == 0) | (x != F.get("least", i - 1)))).drop("least")
    # One row for each place before hashing, as Spark compiles expressions on rows but not those on array elements.
    places = rows.select("doc_id", "row", "hashes", "chosen", F.posexplode("chosen").alias("i", "x")).withColumn("word", place(F.col("x")))
    places = places.withColumn("before", F.when(F.col("i") > 0, place(F.get("chosen", F.col("i") - 1))))
    same = fingerprint(F.col("before")) == fingerprint(F.col("word"))
    return places.select("doc_id", "row", fingerprint(F.col("word")).alias("print"), "word", F.when(same, F.col("word") - F.col("before")).alias("back"))


def _beside(start: Column, end: Column) -> tuple[Column, Column]:
    """Hashes of the words next to both sides of a stretch of ``hashes``, the nearest first."""
    before = F.least(start, F.lit(LEAST_WORDS))
    return F.reverse(F.slice("hashes", start - before + 1, before)), F.slice("hashes", end + 1, F.lit(LEAST_WORDS))


def _shared(own: Column, other: Column) -> Column:
    """How many words next to two stretches are the same, from the nearest on."""
    place = F.array_position(F.zip_with(own, other, lambda a, b: F.coalesce(a != b, F.lit(True))), True)
    return F.when(place > 0, place - 1).otherwise(F.size(own)).cast("int")


def _gaps(stretches: str, size: Column) -> Column:
    """What lies before, between and behind stretches that are in order and may overlap, in a text of so many words."""
    gap = "array<struct<start:int,end:int>>"

    def next_one(so_far: Column, at: Column) -> Column:
        new = F.array(F.struct(so_far["done"].alias("start"), at["start"].alias("end")))
        gaps = F.when(at["start"] >= so_far["done"], F.concat(so_far["gaps"], new)).otherwise(so_far["gaps"])
        return F.struct(F.greatest(so_far["done"], at["end"]).alias("done"), gaps.alias("gaps"))

    nothing = F.struct(F.lit(0).alias("done"), F.array().cast(gap).alias("gaps"))
    return F.aggregate(stretches, nothing, next_one, lambda all: F.concat(all["gaps"], F.array(F.struct(all["done"].alias("start"), size.alias("end")))))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of words that occur earlier, by row, each with the words on both sides of the earlier place.

    Earlier is in a document with a smaller doc_id, or before in the same one.
    """
    prints = saved(fingerprints(docs), "fingerprints")
    heads = prints.where("back is null")
    several = heads.groupBy("print").agg(F.count("*").alias("places")).where("places > 1").select("print")
    heads = saved(heads.join(saved(several, "repeated_fingerprints"), "print").drop("back"), "repeated_places")
    firsts = saved(heads.groupBy("print").agg(F.min(F.struct("doc_id", "row", "word")).alias("first")), "first_places")
    later = heads.join(firsts, "print").where("row != first.row or word != first.word")
    later = later.select("row", "word", F.col("first.row").alias("first_row"), (F.col("word") - F.col("first.word")).alias("shift"))
    circles = prints.where("back is not null").select("row", "word", F.col("row").alias("first_row"), F.col("back").alias("shift"))

    alike = ["row", "first_row", "shift"]
    in_order = Window.partitionBy(*alike).orderBy("word")
    gap = F.coalesce(F.col("word") > F.lag("word").over(in_order) + RUN, F.lit(True)).cast("int")
    joined = later.union(circles).distinct().withColumn("gap", gap).withColumn("run", F.sum("gap").over(in_order))
    joined = joined.groupBy(*alike, "run").agg(F.min("word").alias("start"), (F.max("word") + RUN).alias("end"))
    earlier = [(F.col(c) - F.col("shift")).alias(f"first_{c}") for c in ("start", "end")]
    joined = saved(joined.select("row", "start", "end", "first_row", *earlier), "repeated_stretches")

    wanted = joined.select("first_row", "first_start", "first_end").distinct().groupBy("first_row").agg(F.collect_list(F.struct("first_start", "first_end")).alias("wanted"))
    rows = docs.select(F.col("row").alias("first_row"), "text").join(wanted, "first_row").dropDuplicates(["first_row"])
    rows = _with(rows, "hashes", _hashes(F.col("text")))

    def sides(at: Column) -> Column:
        before, after = _beside(at["first_start"], at["first_end"])
        return F.struct(at["first_start"].alias("first_start"), at["first_end"].alias("first_end"), before.alias("before"), after.alias("after"))

    edges = saved(rows.select("first_row", F.inline(F.transform("wanted", sides))), "edges")
    return joined.join(edges, ["first_row", "first_start", "first_end"]).groupBy("row").agg(F.collect_list(F.struct("start", "end", "before", "after")).alias("stretches"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows with later copies of repeated passages deleted from their texts, and ``removed_words``.

    A passage counts if it has ``least_words`` equal words in a row (up to
    LEAST_WORDS); shorter ones stay, also where they stand side by side.  The
    first copy stays: that of the smallest doc_id, and there the first.  Other
    columns and null texts stay as they are; a text that is all copy becomes
    empty.  Rows that repeat doc_id and text count as one document.
    """
    removed = "removed_words"
    own = [c for c in docs.columns if c != removed]
    kept_as = {c: f"own_{i}" for i, c in enumerate(own) if c != "text"}  # so that no column's name can clash with those used here
    rows = docs.select(*(F.col(c).alias(name) for c, name in kept_as.items()), "text", F.xxhash64("doc_id", "text").alias("row"))
    texts = rows.where("text is not null").select(F.col(kept_as["doc_id"]).alias("doc_id"), "text", "row")
    stretches = saved(repeated_stretches(texts), "stretches_by_row")

    def extended(at: Column) -> Column:
        before, after = _beside(at["start"], at["end"])
        return F.struct((at["start"] - _shared(before, at["before"])).alias("start"), (at["end"] + _shared(after, at["after"])).alias("end"))

    def count(words: Column) -> Column:
        return F.size(F.filter(words, lambda w: F.btrim(w, F.lit(BLANKS)) != ""))

    found = rows.join(stretches, "row", "left")
    found = _with(found, "hashes", F.when(F.col("stretches").isNotNull(), _hashes(F.col("text"))))
    found = _with(found, "repeats", F.sort_array(F.array_distinct(F.filter(F.transform("stretches", extended), lambda r: r["end"] - r["start"] >= least_words)))).drop("hashes", "stretches")
    found = _with(found, "words", F.when(F.size("repeats") > 0, _pieces(F.col("text"))))

    found = _with(found, "gaps", F.when(F.col("words").isNotNull(), _gaps("repeats", F.size("words")))).drop("repeats")

    def words(start: Column, end: Column) -> Column:
        return F.slice("words", start + 1, end - start)

    deleted = F.transform("gaps", lambda gap, i: words(gap["end"], F.coalesce(F.get("gaps", i + 1)["start"], gap["end"])))
    found = _with(found, "kept", F.flatten(F.transform("gaps", lambda gap: words(gap["start"], gap["end"]))))
    found = _with(found, removed, F.when(F.col("kept").isNotNull(), count(F.flatten(deleted))).otherwise(0).cast("long"))
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "")).otherwise(F.col("text"))
    return found.select(*(text.alias(c) if c == "text" else F.col(kept_as[c]).alias(c) for c in own), removed)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with later copies of repeated passages deleted."""
    return without_repeats(read_documents(spark, tables)).select("doc_id", "text", "removed_words")


def with_first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without later copies of passages; those that consist of nothing else go."""
    found = without_repeats(docs)
    return found.where((F.col("removed_words") == 0) | (F.trim(F.translate("text", "\t\r\n", "   ")) != "")).select(*docs.columns)
