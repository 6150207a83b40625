"""Find personal data: e-mail and IP addresses, payment card and phone numbers.

Exact patterns with checks (number ranges, Luhn digits) find what is certain.
Loose generators propose further spans, often several readings of one span; a
gradient-boosted model scores them by their format and what stands around them,
having learned from the certain ones.  A proposal is added if its score reaches
the threshold at which held-out proposals of its kind were nearly all right.

Everything runs as column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.text import NO_ID, original_id
from claimspark.session import store, tune

KINDS = ("email", "ip", "card", "phone")

# What surely has the form of each kind.  The look-behinds keep a search from
# starting again inside a run of characters that has already failed.
CERTAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What may be personal data: addresses with a written-out or bracketed sign, and any longer number.
PROPOSED_ADDRESS = (
    r"(?<!\S)[^\s@]{1,64}+(?:\s?(?:@|\[at\]|\(at\))\s?[A-Za-z0-9-]{1,63}+(?:(?:\.|\s?\[dot\]\s?|\s?\(dot\)\s?|\sdot\s)[A-Za-z0-9-]{1,63}+)++"
    r"|\sat\s[A-Za-z0-9-]{1,63}+(?:\sdot\s[A-Za-z0-9-]{1,63}+)++)"
)
PROPOSED_NUMBER = r"[+(]?[0-9](?:[\x20().:/-]{0,3}+[0-9]){6,}+"
# A run of numbers is also read in parts: any of its numbers next to each other, up to the digits of the longest kind.
PART = r"[+(]?[0-9]++"
LEAST_DIGITS, MOST_DIGITS = 7, 19
AROUND = 24
PATTERNS = CERTAIN | {"address": PROPOSED_ADDRESS, "number": PROPOSED_NUMBER}
FEATURES = (
    "is_ip", "is_card", "is_phone", "length", "digits", "spaces", "dots", "dashes", "brackets", "plus", "at_sign", "luhn", "small_parts",
    "named_before", "word_before", "word_after", "digit_near",
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn check: every second digit from the right counts double, less 9 if above 9."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    total = F.aggregate(places, F.lit(0), lambda total, place: total + value(place))
    return F.when(F.length(digits).between(1, 40), total % 10 == 0).otherwise(False)


def small_parts(address: Column) -> Column:
    """Whether all numbers between dots are 255 at most."""
    parts = F.split(address, r"\.")
    return F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _holds(kind: str, found: Column) -> Column:
    digits = _digits(found)
    return {
        "email": F.lit(True),
        "ip": small_parts(found),
        "card": F.length(digits).between(16, 19) & passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _pieces(found: Column, between: Column) -> Column:
    """A list of each match with the length of the text since the match before it, and what stands around it.

    ``between`` holds the text around the matches, one piece more than there are matches.
    """
    piece = lambda i: F.struct(
        i.alias("place"), F.length(F.get(between, i)).alias("gap"), F.get(found, i).alias("text"),
        F.right(F.get(between, i), F.lit(AROUND)).alias("before"), F.left(F.get(between, i + 1), F.lit(AROUND)).alias("after"),
    )
    none = F.array().cast("array<struct<place:int,gap:int,text:string,before:string,after:string>>")
    return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(0), F.size(found) - 1), piece)).otherwise(none)


def _placed(pieces: DataFrame, *keys: str) -> DataFrame:
    """``pieces`` with their ``start`` and ``end`` in the text that ``keys`` name; pieces of repeated texts count once."""
    in_text = Window.partitionBy(*keys).orderBy("place")
    fresh = pieces.withColumn("is_first", F.coalesce(F.lag("place").over(in_text) != F.col("place"), F.lit(True)))
    step = F.when(F.col("is_first"), F.col("gap") + F.length("text"))
    ends = fresh.withColumn("end", F.sum(step).over(in_text.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).filter("is_first")
    return ends.withColumn("start", F.col("end") - F.length("text")).drop("gap", "is_first")


def find_matches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``id``, ``twin`` and the ``pieces`` that each pattern finds; ``kind`` counts on from ``KINDS`` for proposals."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # A text without the sign that a pattern needs is not searched for it.
    worth = {
        "email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]{2}|[0-9][ -][0-9]"), "phone": text.contains("+"),
        "address": text.rlike(r"@|\[at\]|\(at\)|\sat\s"), "number": text.rlike("[0-9]"),
    }
    nothing = F.array().cast("array<string>")
    searched = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("twin"),
        *(F.when(worth[k], F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(nothing).alias(f"{k}_found") for k, p in PATTERNS.items()),
        *(F.when(worth[k], F.split(text, p, -1)).otherwise(nothing).alias(f"{k}_between") for k, p in PATTERNS.items()),
    )
    of_kind = lambda i, k: F.transform(_pieces(F.col(f"{k}_found"), F.col(f"{k}_between")), lambda p: F.struct(F.lit(i).alias("kind"), p.alias("piece")))
    return store(searched.select("id", "twin", F.concat(*(of_kind(i, k) for i, k in enumerate(PATTERNS))).alias("pieces")), "matches")


def find_spans(matches: DataFrame) -> DataFrame:
    """A row per certain or proposed span: ``id``, ``twin``, ``kind``, ``start``, ``end``, ``text``, ``before``, ``after``."""
    pieces = matches.select("id", "twin", F.inline("pieces")).select("id", "twin", "kind", "piece.*")
    holds = F.lit(True)
    for i, kind in enumerate(KINDS):
        holds = F.when(F.col("kind") == i, _holds(kind, F.col("text"))).otherwise(holds)
    return store(_placed(pieces, "id", "twin", "kind").filter(holds), "spans")


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (a["end"] > b["start"])


def parts_of_runs(numbers: DataFrame) -> DataFrame:
    """The shorter numbers in each run of ``numbers``, which start and end at its separators and may overlap each other.

    Each number of a run is put together with those after it, up to the most
    digits that any kind has, so the work grows with the length of the run.
    """
    run = numbers.select(
        "id", "twin", F.struct("start", "end", "before", "after").alias("run"),
        F.regexp_extract_all("text", F.lit(PART), F.lit(0)).alias("found"), F.split("text", PART, -1).alias("between"),
    )
    pieces = run.filter(F.size("found") > 1).select("id", "twin", "run", F.inline(_pieces(F.col("found"), F.col("between"))))
    in_run = Window.partitionBy("id", "twin", "run").orderBy("place")
    # Longer numbers belong to no part; of them only what may stand next to one is kept.
    number = F.struct(
        "start", "end", F.left("text", F.lit(AROUND)).alias("text"), F.right("text", F.lit(AROUND)).alias("tail"), "before", "after",
    )
    ahead = _placed(pieces, "id", "twin", "run").select(
        "id", "twin", "run", F.collect_list(number).over(in_run.rowsBetween(0, MOST_DIGITS)).alias("ahead"),
        F.lag(F.right("text", F.lit(AROUND))).over(in_run).alias("previous"),
    )
    first = F.get("ahead", F.lit(0))

    def up_to(j: Column) -> Column:
        last, more = F.get("ahead", j), F.slice("ahead", F.lit(2), j)
        return F.struct(
            (F.col("run.start") + first["start"]).alias("start"), (F.col("run.start") + last["end"]).alias("end"),
            F.concat(first["text"], F.array_join(F.transform(more, lambda p: F.concat(p["before"], p["text"])), "")).alias("text"),
            F.coalesce(F.right(F.concat("previous", first["before"]), F.lit(AROUND)), F.col("run.before")).alias("before"),
            F.coalesce(F.left(F.concat(last["after"], F.get("ahead", j + 1)["text"]), F.lit(AROUND)), F.col("run.after")).alias("after"),
        )

    parts = F.transform(F.sequence(F.lit(0), F.least(F.lit(MOST_DIGITS), F.size("ahead")) - 1), up_to)
    shorter = ahead.select("id", "twin", "run", F.inline(parts))
    is_whole = (F.col("start") == F.col("run.start")) & (F.col("end") == F.col("run.end"))
    return shorter.filter(~is_whole & F.length(_digits(F.col("text"))).between(LEAST_DIGITS, MOST_DIGITS)).drop("run")


def with_known(readings: DataFrame, base: DataFrame) -> DataFrame:
    """``readings`` with ``known``: for each kind, whether a certain span of ``base`` overlaps the reading.

    Of the certain spans that start before a reading ends, one reaches past its
    start exactly if any overlaps it, so one pass over each document in order is enough.
    """
    certain = base.select("id", "twin", F.col("start").alias("at"), F.lit(1).alias("is_base"), F.col("kind").alias("base_kind"), F.col("end").alias("base_end"))
    asked = readings.select("*", F.col("end").alias("at"), F.lit(0).alias("is_base"))
    so_far = Window.partitionBy("id", "twin").orderBy("at", "is_base").rowsBetween(Window.unboundedPreceding, 0)
    reached = [F.coalesce(F.max(F.when(F.col("base_kind") == i, F.col("base_end"))).over(so_far), F.lit(0)) for i in range(len(KINDS))]
    rows = asked.unionByName(certain, allowMissingColumns=True).withColumn("reached", F.array(*reached)).filter("is_base = 0")
    return rows.select(*readings.columns, F.transform("reached", lambda end: end > F.col("start")).alias("known"))


def proposals(spans: DataFrame) -> DataFrame:
    """A row per reading of each proposed span, with its features and whether a certain span of that kind lies there.

    A reading that passes the check of its kind, but is written in a way that
    the pattern does not know, is open: it is neither right nor wrong yet.
    A part of a longer run is only read where no certain span lies, and as the
    kinds whose check it passes.
    """
    address, number = len(KINDS), len(KINDS) + 1
    runs = spans.filter(F.col("kind") >= address).select("id", "twin", "start", "end", "text", "before", "after", (F.col("kind") == address).alias("is_address"), F.lit(False).alias("is_part"))
    parts = parts_of_runs(spans.filter(F.col("kind") == number)).select("*", F.lit(False).alias("is_address"), F.lit(True).alias("is_part"))
    known = with_known(runs.unionByName(parts), spans.filter(F.col("kind") < address)).withColumn("is_known", F.exists("known", lambda k: k))
    kinds = F.when(F.col("is_address"), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2), F.lit(3)))
    rows = known.filter(~(F.col("is_part") & F.col("is_known"))).select("*", F.explode(kinds).alias("kind"))
    text, digits, count = F.col("text"), _digits(F.col("text")), lambda pattern: F.regexp_count("text", F.lit(pattern))
    flags = {
        "is_ip": F.col("kind") == 1, "is_card": F.col("kind") == 2, "is_phone": F.col("kind") == 3,
        "length": F.length(text), "digits": F.length(digits), "spaces": count(r"\s"), "dots": count(r"\."), "dashes": count("-"),
        "brackets": count(r"[()\[\]]"), "plus": text.startswith("+"), "at_sign": text.contains("@"), "luhn": passes_luhn(digits),
        "small_parts": (count(r"\.") == 3) & small_parts(text),
        "named_before": F.col("before").rlike(r"(?i)(?:mail|phone|tel|fax|call|mobile|card|visa|ip|host|server)\W*$"),
        "word_before": F.col("before").rlike(r"\p{L}\W*$"), "word_after": F.col("after").rlike(r"^\W*\p{L}"),
        "digit_near": F.col("before").rlike(r"[0-9]\W*$") | F.col("after").rlike(r"^\W*[0-9]"),
    }
    label = F.get("known", F.col("kind"))
    passes_check = (
        F.when(F.col("kind") == 0, ~flags["at_sign"]).when(F.col("kind") == 1, flags["small_parts"])
        .when(F.col("kind") == 2, F.length(digits).between(16, 19) & flags["luhn"]).otherwise(flags["plus"] & F.length(digits).between(8, 15))
    )
    judged = rows.filter(~F.col("is_part") | passes_check).select(
        "id", "twin", "kind", "start", "end", label.cast("double").alias("label"), (~label & passes_check).alias("is_open"),
        "is_known", *(F.coalesce(flags[name].cast("double"), F.lit(0.0)).alias(name) for name in FEATURES),
    )
    return store(judged, "span-readings")


def _scored(rows: DataFrame, model: GBTClassificationModel) -> DataFrame:
    with_features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return model.transform(with_features).withColumn("score", vector_to_array("probability")[1])


def train_span_model(rows: DataFrame, min_precision: float) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """A boosted model and each kind's threshold, learned from all proposals but open ones.

    Proposals with equal features count together, as one row with their number
    as its weight.  A quarter of the documents is held out to set the
    thresholds: the lowest score from which on ``min_precision`` of the
    proposals are right.  Returns None if there are not both right and wrong
    proposals to learn from.
    """
    held_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    alike = rows.filter(~F.col("is_open")).groupBy(held_out.alias("is_held_out"), "kind", "label", *FEATURES)
    counted = store(alike.agg(F.count(F.lit(1)).cast("double").alias("weight")), "counted-readings")
    learned = counted.filter(~F.col("is_held_out"))
    if learned.select("label").distinct().count() < 2:
        return None
    with_features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learned)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=0, weightCol="weight").fit(with_features)
    by_score = _scored(counted.filter("is_held_out"), model).groupBy("kind", "score").agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    )
    down = Window.partitionBy("kind").orderBy(F.col("score").desc())
    precise = by_score.withColumn("precision", F.sum("right").over(down) / F.sum("all").over(down)).filter(F.col("precision") >= min_precision)
    return model, {r.kind: max(r.score, 0.5) for r in precise.groupBy("kind").agg(F.min("score").alias("score")).collect()}


def best_apart(rows: DataFrame) -> DataFrame:
    """Per document, the spans ``added`` that overlap no other with a higher score, or as high a score and more length."""
    place = Window.partitionBy("id", "twin").orderBy("start", "end", "kind")
    begins = F.coalesce(F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
    # Only spans of one cluster can overlap.
    clusters = rows.withColumn("begins", begins.cast("int")).withColumn("cluster", F.sum("begins").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("rank"), (F.col("start") - F.col("end")).alias("size"), "kind", "start", "end")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    take = lambda taken, s: F.when(F.exists(taken, lambda t: _overlap(t, s)), taken).otherwise(
        F.concat(taken, F.array(F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    )
    chosen = clusters.groupBy("id", "twin", "cluster").agg(best_first.alias("spans")).select("id", "twin", F.aggregate("spans", none, take).alias("spans"))
    return chosen.groupBy("id", "twin").agg(F.flatten(F.collect_list("spans")).alias("added"))


def personal_data(docs: DataFrame, min_precision: float = 0.98) -> DataFrame:
    """The personal data in each document of ``docs (doc_id, text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``base`` (spans that match
    a pattern and pass its check) and ``spans`` (those and the added ones), both
    lists of ``(kind, start, end)`` in the order of ``KINDS`` and the text.
    Positions count characters; the end is exclusive.  Patterns match from the
    left without overlap; a match that fails its check is dropped and not tried
    again.  Added spans overlap no other.  A null text is empty; repeated rows
    are judged alike; other columns are ignored.
    """
    tune(docs.sparkSession)
    matches = find_matches(docs)
    found = find_spans(matches)
    rows = proposals(found)
    span, none = F.struct("kind", "start", "end"), F.array().cast("array<struct<kind:int,start:int,end:int>>")
    base = found.filter(F.col("kind") < len(KINDS)).groupBy("id", "twin").agg(F.array_sort(F.collect_list(span)).alias("base"))
    certain = matches.select("id", "twin").join(base, ["id", "twin"], "left").withColumn("base", F.coalesce("base", none))
    trained = train_span_model(rows, min_precision)
    if trained is None or not trained[1]:
        return certain.select(original_id().alias("doc_id"), "base", F.col("base").alias("spans"))
    model, thresholds = trained
    threshold = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))[F.col("kind")]
    added = best_apart(_scored(rows.filter(~F.col("is_known")), model).filter(F.col("score") >= threshold))
    spans = F.array_sort(F.concat("base", F.coalesce("added", none)))
    return certain.join(added, ["id", "twin"], "left").select(original_id().alias("doc_id"), "base", spans.alias("spans"))


def number_of(spans: str, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def described(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
