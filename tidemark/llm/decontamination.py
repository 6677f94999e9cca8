"""Benchmark passages in documents, found with a positional inverted index.

The index holds a posting (document, position, term) for every word that occurs in the
benchmark at all. Each benchmark window is looked up from its rarest terms: their posting lists
are shifted by the terms' places in the window, and where two of them meet, a few words off at
most, is a candidate. Those are confirmed against the document's words, as occurrences or as
proximity matches. A proximity match may lack some terms, so as many are looked up as may be
absent, and two more: two at least are then there. Windows of one item overlap and share their
rarest terms, so terms meet by their places in the item first, and in its windows only then.

All steps are DataFrame functions. Documents are only ever grouped one by one, and a window
brings at most one candidate per position, so frequent passages spread over all tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import discard, stored
from tidemark.session import run_folder

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Proximity: how far terms may be off, and the share of a window's terms that must be near.
SLACK_WORDS, NEAR_SHARE = 3, 0.8
#: The benchmark's terms and windows are broadcast up to this size; beyond it, Spark joins them by key.
BROADCAST_BYTES = 64 << 20


def word_list(text: str | Column) -> Column:
    """Words of a text: digits, letters and all characters beyond ASCII, with A-Z lower-cased; NULL has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(column, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))


def _small(table: DataFrame, measured: Column) -> DataFrame:
    """The table with a broadcast hint if its measured size allows one."""
    size = table.agg(F.coalesce(F.sum(measured), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the benchmark: ``window_id``, ``words``, the ``items`` that hold them, and the ``source`` of one (``passage``, ``at``)."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))
    each = items.select("item_id", word_list("text").alias("all")).where(F.size("all") > 0).select("item_id", "all", F.explode(starts).alias("at"))
    windows = each.select("item_id", F.slice("all", F.col("at") + 1, F.lit(size)).alias("words"), F.struct(F.xxhash64("all").alias("passage"), "at").alias("source"))
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items"), F.min("source").alias("source")).withColumn("window_id", F.md5(F.array_join("words", " ")))


def _covered(hits: str) -> Column:
    """Number of distinct positions in spans that are sorted by start."""
    step = lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).cast("long").alias("n")
    )
    return F.aggregate(hits, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), step, lambda a: a["n"])


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans`` and ``n_near``.

    A window is ``window`` successive words of a benchmark item (``item_id``, ``text``), or all
    words of a shorter one. ``spans`` lists where windows occur (``start``, ``end``, exclusive),
    ``n_hit`` counts the words inside any of them, and ``items`` holds the ids of the items they
    come from. ``n_near`` counts windows that do not occur, though at least ``NEAR_SHARE`` of
    their terms lie within ``slack`` words of their place.

    NULL and wordless texts have no words and no hits; a NULL item id is left out of ``items``.
    Repeated rows are kept, each with its own result. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "decontamination")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.select("*", F.coalesce("doc_id", F.lit(-(2**63))).alias("row_id"), F.xxhash64("text").alias("row_key"))
    row = ["row_id", "row_key"]

    windows = stored(benchmark_windows(benchmark.select("item_id", "text"), window), f"{folder}/windows")
    terms = windows.select(F.explode("words").alias("term")).distinct()
    postings = texts.select(*row, F.posexplode(word_list("text")).alias("position", "term"))
    postings = stored(postings.join(_small(terms, F.length("term") + 40), "term"), f"{folder}/postings")

    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    of_window = Window.partitionBy("window_id")
    placed = windows.select("window_id", "source.*", F.posexplode("words").alias("place", "term")).groupBy("window_id", "passage", "at", "term").agg(F.min("place").alias("place"))
    ranked = placed.join(frequency, "term", "left").withColumn("terms", F.count("*").over(of_window))
    # terms that no document holds are absent everywhere, which leaves fewer that may be absent besides
    spare = F.col("terms") - F.ceil(F.lit(NEAR_SHARE) * F.col("terms")) - F.count_if(F.col("n").isNull()).over(of_window)
    ranked = ranked.withColumn("spare", spare).where(F.col("n").isNotNull() & (F.col("spare") >= 0))
    ranked = ranked.withColumn("rank", F.row_number().over(of_window.orderBy("n", "place"))).where(F.col("rank") <= F.col("spare") + 2)
    ranked = ranked.select("window_id", "terms", "passage", "at", (F.col("at") + F.col("place")).alias("offset"), "term", "rank")
    anchors = stored(ranked, f"{folder}/anchors")
    spots = _small(anchors.groupBy("passage", "offset", "term").agg((F.min("terms") == 1).alias("alone")), F.length("term") + 60)

    # the same start: the document's place of the passage's first word
    near_by = lambda *group: Window.partitionBy(*row, *group).orderBy("start").rangeBetween(-slack, slack)
    meet = lambda place, *group: F.min(place).over(near_by(*group)) < F.max(place).over(near_by(*group))
    shifted = postings.join(spots, "term").select(*row, "passage", "offset", "alone", (F.col("position") - F.col("offset")).alias("start"))
    shifted = shifted.withColumn("met", meet("offset", "passage")).where(F.col("met") | F.col("alone")).select(*row, "passage", "offset", "start").distinct()
    inside = shifted.join(_small(anchors.drop("term"), F.lit(60)), ["passage", "offset"])
    met = inside.withColumn("met", meet("rank", "window_id")).where(F.col("met") | (F.col("terms") == 1))
    met = met.select(*row, "window_id", (F.col("start") + F.col("at")).alias("start")).distinct()
    found = met.join(_small(windows.drop("source"), F.length(F.array_join("words", " ")) + 16 * F.size("items") + 120), "window_id")
    candidates = found.groupBy(*row).agg(F.collect_list(F.struct("start", "words", "items")).alias("candidates"))
    candidates = stored(candidates, f"{folder}/candidates")
    discard(documents.sparkSession, folder, "windows", "postings", "anchors")

    own = texts.join(candidates, row, "left").select("doc_id", word_list("text").alias("own"), "candidates")
    here = lambda c: (c["start"] >= 0) & (F.slice("own", F.greatest(c["start"], F.lit(0)) + 1, F.size(c["words"])) == c["words"])
    around = lambda c: F.slice("own", F.greatest(c["start"] - slack, F.lit(0)) + 1, F.size(c["words"]) + 2 * slack)
    near = lambda c: ~here(c) & (F.size(F.array_intersect(c["words"], around(c))) >= NEAR_SHARE * F.size(F.array_distinct(c["words"])))
    none = F.expr("array()")
    exact = own.select("doc_id", F.size("own").cast("long").alias("n_words"), F.filter("candidates", here).alias("hits"), F.filter("candidates", near).alias("close"))
    words = lambda found: F.transform(found, lambda c: c["words"])
    spans = F.array_sort(F.transform("hits", lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["words"])).alias("end"))))
    exact = exact.select("doc_id", "n_words", spans.alias("spans"), F.array_distinct(F.flatten(F.transform("hits", lambda c: c["items"]))).alias("items"), F.size(F.array_except(words("close"), words("hits"))).alias("n_near"))
    return exact.select(
        "doc_id",
        "n_words",
        F.coalesce(_covered("spans"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("spans", none).alias("spans"),
        F.greatest("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
