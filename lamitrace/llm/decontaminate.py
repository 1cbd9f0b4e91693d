"""Finding benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units give way to typed placeholders.
Windows of template words are hashed and joined. Of a matching stretch, the longest part
with consistent slots counts: there, the same filling in the question always stands for
the same filling in the document, as it does in any unchanged copy. All steps are Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import stored

# Template words for slots. Other template words hold only letters and digits, so none can be NAME or UNIT.
NUMBER, NAME, UNIT = "0", "@", "#"
UNITS = ("mm|cm|km|m|kg|mg|g|lb|lbs|oz|ml|l|s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|meters|metres|miles|feet|inches|"
         "kilometers|kilometres|kilograms|grams|liters|litres|dollars|euros|cents|percent|degrees|watts|volts|joules|newtons")
WINDOW = 8
# So many words of a window must be more than slots, or any list of names would match any other.
LITERAL = 3


def _whole_numbers(text: Column) -> Column:
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"[.,](?=[0-9])(?<=[0-9].)", "")).otherwise(text)


def _words(text: Column) -> Column:
    """Text as words with one space between them; a number with separators is one word."""
    return F.trim(F.regexp_replace(_whole_numbers(text), r"[^\p{L}\p{N}]+", " "))


def _sentences(text: Column, lines: bool) -> Column:
    """The sentences of a text as lower-case words; with lines, each line break ends one too."""
    ended = F.regexp_replace(_whole_numbers(text), r"[^\p{L}\p{N}\s\p{Z},'’-]+" + (r"|[\r\n]+" if lines else ""), "|")
    words = F.regexp_replace(F.lower(ended), r"[^\p{L}\p{N}|]+", " ")
    return F.filter(F.split(words, r" ?\|[| ]*"), lambda s: F.trim(s) != "")


def _find_short_items(texts: DataFrame, short: DataFrame) -> DataFrame:
    """(_id, _item, n_words, n_changed) where all sentences of a short item stand in a text as whole sentences or lines.

    texts has _id and text; short has _item, text and n_words.
    """
    joined = lambda sentences: F.array_join(F.transform(sentences, lambda s: F.trim(s)), "|")
    layouts = [_sentences(F.col("text"), lines) for lines in (True, False)]
    asked = stored(short.select("_item", "n_words", F.explode(F.array(*layouts)).alias("sentences"))
                   .select("_item", "n_words", joined(F.col("sentences")).alias("run"), F.size("sentences").alias("count")).distinct(), "short-items")
    # At most WINDOW - 1 different counts, as each sentence has a word.
    counts = [r[0] for r in asked.select("count").distinct().collect()]
    told = texts.select("_id", F.explode(F.array(*layouts)).alias("sentences"))
    runs_of = lambda count: F.transform("sentences", lambda _, i: joined(F.slice("sentences", i + 1, F.lit(count))))
    told = told.select("_id", F.explode(F.array_distinct(F.concat(*map(runs_of, counts)))).alias("run"))
    return told.join(asked, "run").select("_id", "_item", "n_words", F.lit(0).alias("n_changed")).distinct()


def _template(words: Column, names: bool = True) -> Column:
    """The template word for each word, in the same places; without names, those stay words.

    Any capitalised word can be a name, also at the start of a sentence. Numbers next to each
    other are no slots: rows of numbers have nothing else that tells one from another.
    """
    lower = F.lower(F.regexp_replace(words, r"(?<![^ ])\p{Lu}\p{Ll}[^ ]*", NAME) if names else words)
    numbered = F.regexp_replace(F.regexp_replace(lower, "(?<![0-9]|[0-9] )[0-9]+(?![0-9]| [0-9])", NUMBER), rf"(?<![^ ])0 (?:{UNITS})(?![^ ])", f"{NUMBER} {UNIT}")
    return F.split(F.when(words.rlike("[0-9]"), numbered).otherwise(lower), " ")


def _placed(texts: DataFrame, columns: list[str], literal: int = 0) -> DataFrame:
    """columns, place and window for each run of WINDOW template words of the texts in column words.

    Runs with names have a second window in which those are words, so that copies in
    other case match too. Windows with fewer than `literal` words beside their slots are left out.
    A window's hash joins those of its halves. Each length is a column of its own, which
    Spark then computes once.
    """
    kinds = {"_named": True, "_plain": False}
    parts = [F.transform(_template(F.col("words"), names), lambda w: F.xxhash64(w)).alias(c) for c, names in kinds.items()]
    if literal:
        parts += [F.transform(_template(F.col("words"), names), lambda w: (~w.isin(NUMBER, NAME, UNIT)).cast("int")).alias(f"{c}_words")
                  for c, names in kinds.items()]
    hashed = texts.select(*columns, *parts)
    length = 1
    while length < WINDOW:
        def joined(c: str) -> Column:
            join = (lambda a, b: a + b) if c.endswith("_words") else (lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
            return F.zip_with(c, F.slice(c, F.lit(length + 1), F.greatest(F.size(c) - length, F.lit(0))), join).alias(c)

        hashed = hashed.select(*columns, *[joined(c) for c in hashed.columns[len(columns):]])
        length *= 2
    # Without "outer", Spark would also compute every window in a filter for texts that have none.
    both = hashed.select(*columns, F.posexplode_outer(F.arrays_zip(*hashed.columns[len(columns):])).alias("place", "_both"))
    windows = F.when(F.col("_both._named") == F.col("_both._plain"), F.array("_both._named")).otherwise(F.array("_both._named", "_both._plain"))
    if literal:
        windows = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(f"_both.{c}_words") >= literal, F.col(f"_both.{c}")) for c in kinds])))
    return both.where("_both._named is not null").select(*columns, "place", F.explode(windows).alias("window"))


def _slots() -> Column:
    """The slots (at, kind, asked, told) of an alignment that lie in a common window; gaps between windows have none."""
    words = F.transform(F.arrays_zip("_kinds", "_asked", "_told"), lambda s, i: F.struct(
        i.alias("at"), s["_kinds"].alias("kind"), F.lower(s["_asked"]).alias("asked"), F.lower(s["_told"]).alias("told")))
    return F.filter(words, lambda s: s["kind"].isin(NUMBER, NAME, UNIT) & F.exists("_ats", lambda at: (s["at"] >= at) & (s["at"] < at + WINDOW)))


def _clashes() -> Column:
    """(before, at) for each slot whose filling in the question stood for another one in the document before, last at before."""
    before = lambda s: F.array_max(F.transform(F.filter("_slots", lambda e: (
        (e["at"] < s["at"]) & (e["kind"] == s["kind"]) & (e["asked"] == s["asked"]) & (e["told"] != s["told"]))), lambda e: e["at"]))
    return F.filter(F.transform("_slots", lambda s: F.struct(before(s).alias("before"), s["at"].alias("at"))), lambda c: c["before"].isNotNull())


def _longest_consistent() -> Column:
    """(n, start, end) of the stretch without a clash that holds the most common windows, n."""
    def stretch(start: Column) -> Column:
        end = F.coalesce(F.array_min(F.transform(F.filter("_clashes", lambda c: c["before"] >= start), lambda c: c["at"])), F.col("_length"))
        return F.struct(F.size(F.filter("_ats", lambda at: (at >= start) & (at + WINDOW <= end))).alias("n"), start.alias("start"), end.alias("end"))

    starts = F.concat(F.array(F.lit(0)), F.transform("_clashes", lambda c: c["before"] + 1))
    return F.array_max(F.transform(F.array_distinct(starts), stretch))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", min_words: int = 13) -> DataFrame:
    """(id, item, n_words, n_changed) for each document and benchmark item that share a passage.

    Lists of names match only as they are, and rows of numbers likewise.
    A passage counts when at least min_words words, or the whole item if it is
    shorter, match as templates in one alignment with consistent slots. n_words is its
    length, n_changed how many of its slots are filled differently. Items of fewer than
    WINDOW words occur by chance inside other sentences, so they count where they fill
    whole sentences or lines, unchanged but for case and punctuation.
    Null and empty texts and null ids match nothing; rows that repeat an id count as one
    document; other columns are not read.
    """
    items = stored(benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
                   .select(F.col(item_col).alias("_item"), _words(F.col(item_text_col)).alias("words")), "benchmark-words")
    of_items = stored(_placed(items, ["_item"], LITERAL).withColumnRenamed("place", "_at"), "benchmark-windows")
    # Rows that repeat an id can hold different texts, which the text's hash keeps apart.
    told = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_whole"))
    texts_of = lambda rows: rows.select("_id", _words(F.col("_whole")).alias("words")).withColumn("_text", F.xxhash64("words"))
    # Spark broadcasts the benchmark's windows if the stored table is small enough, and shuffles both sides if not.
    met = (_placed(texts_of(told), ["_id", "_text"]).join(of_items, "window")
           .groupBy("_id", "_text", "_item", (F.col("place") - F.col("_at")).alias("_shift")).agg(F.sort_array(F.collect_set("_at")).alias("_ats"))
           .withColumns({"_from": F.get("_ats", F.lit(0)), "_length": F.array_max("_ats") - F.array_min("_ats") + WINDOW}))
    met = stored(met, "benchmark-matches")

    # Only the few texts with a match are cut into words again and moved.
    texts = texts_of(told.join(met.select("_id"), "_id", "left_semi"))
    cut = lambda words, start: F.slice(words, start + 1, F.col("_length"))
    aligned = (met.join(items.withColumnRenamed("words", "_item_words"), "_item").join(texts, ["_id", "_text"])
               .withColumn("_asked", cut(F.split("_item_words", " "), F.col("_from")))
               .withColumn("_told", cut(F.split("words", " "), F.col("_from") + F.col("_shift")))
               .withColumn("_kinds", cut(_template(F.col("_item_words")), F.col("_from")))
               .withColumn("_ats", F.transform("_ats", lambda at: at - F.col("_from")))
               .select("_id", "_item", "_ats", "_length", F.size(F.split("_item_words", " ")).alias("_item_size"), _slots().alias("_slots"))
               .withColumn("_clashes", _clashes()).withColumn("_best", _longest_consistent()))
    # Stored first, or Spark would move the filter below these columns and compute them anew for each slot.
    aligned = stored(aligned.select("_id", "_item", "_item_size", "_slots", "_best"), "benchmark-alignments")
    inside = F.filter("_slots", lambda s: (s["at"] >= F.col("_best.start")) & (s["at"] < F.col("_best.end")))
    fillings = F.array_distinct(F.transform(inside, lambda s: F.struct(s["kind"], s["asked"], s["told"])))
    # Windows that overlap or touch cover one word each and WINDOW - 1 more; a gap between them breaks off the passage.
    covered = F.col("_best.n") + WINDOW - 1
    found = (aligned.where((F.col("_best.n") > 0) & (covered >= F.least(F.lit(min_words), F.col("_item_size"))))
             .groupBy("_id", "_item")
             .agg(F.max(covered).cast("int").alias("n_words"),
                  F.min(F.size(F.filter(fillings, lambda s: s["asked"] != s["told"]))).alias("n_changed")))
    short = (benchmark.select(F.col(item_col).alias("_item"), F.col(item_text_col).alias("text")).where("_item is not null")
             .withColumn("words", _words(F.col("text"))).where("words <> ''").withColumn("n_words", F.size(F.split("words", " ")))
             .where(F.col("n_words") < WINDOW))
    if not short.isEmpty():
        found = found.union(_find_short_items(docs.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("_id"), F.col(text_col).alias("text")), short))
    return found.withColumnsRenamed({"_id": id_col, "_item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = stored(find_benchmark_text(docs, benchmark, id_col, **settings).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti").select(*docs.columns)
