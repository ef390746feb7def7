"""Personal identifiers in text: fixed patterns, and contexts learned from what these find.

E-mail addresses, IP addresses, card numbers and phone numbers follow patterns.  They are the seeds
for a search of identifiers that the patterns miss, such as phone numbers without a country code.  A
lexical pattern is the word before or after a candidate.  Patterns and candidates form a graph: a
pattern is trusted for a kind if nearly all distinct candidates that it surrounds are of that kind,
where those that are unknown but look like the kind count neither way.  What stands in a trusted
pattern is taken for the kind and lends support to the other patterns around it.  Both are computed
in turn until no further pattern is trusted.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
TRUST = 0.95  # share of a pattern's candidates from which it is believed
SUPPORT = 20  # distinct candidates of a kind that a pattern must surround
RUN = 128  # matches whose places are added up together
BLOCK = 8192  # characters of a text that are masked together

# Possessive forms of the plain patterns: they match the same text, in time linear in its length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What may be an identifier: a number with single or double separators inside, and two names around
# an at sign, which may be spelled out in brackets.
CANDIDATE = (
    r"(?<![A-Za-z0-9])\+?\(?[0-9](?:[\x20().:/-]{0,2}[0-9])*+"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9][A-Za-z0-9.-]*+"
)


def _resembles(kind: str, hit: Column) -> Column:
    """Whether a candidate looks like a kind, though it may break the rules of its pattern."""
    digits = F.length(F.regexp_replace(hit, "[^0-9]", ""))
    named = hit.rlike("[A-Za-z]")
    return {
        "email": named,
        "ip": hit.rlike(r"^[0-9]{1,3}(?:[.:-][0-9]{1,3}){3}$"),
        "card": ~named & digits.between(12, 19),
        "phone": ~named & digits.between(7, 15),
    }[kind]


def _passes(kind: str, hit: Column) -> Column:
    """Whether a match is valid: number ranges, digit counts and the card checksum."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return ~hit.rlike(r"(?<![0-9])0*+(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?![0-9])")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        # every second digit from the right counts double, less nine if that exceeds nine
        numbers = F.transform(F.split(F.reverse(digits), ""), lambda x, i: F.when(
            i % 2 == 0, x.cast("int")).otherwise(x.cast("int") * 2 - F.when(x >= "5", 9).otherwise(0)))
        total = F.aggregate(numbers, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
        return F.length(digits).between(13, 19) & (F.when(F.length(digits) < 20, total) % 10 == 0)
    return F.lit(True)


def _runs(items: str) -> Column:
    """The array column ``items`` in runs of bounded size.

    Work that grows with the square of its input is done within runs, so that a text takes time in
    proportion to its matches.
    """
    starts = F.filter(F.sequence(F.lit(0), F.size(items), F.lit(RUN)), lambda at: at < F.size(items))
    return F.transform(starts, lambda at: F.slice(items, at + 1, F.lit(RUN)))


def _sums_before(sizes: str) -> Column:
    """For each number of an array column, the sum of those before it."""
    zero = F.lit(0).cast("long")

    def summed(numbers: Column) -> Column:
        start = F.struct(zero.alias("sum"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(numbers, start, lambda state, x: F.struct(
            (state["sum"] + x).alias("sum"), F.concat(state["before"], F.array(state["sum"])).alias("before")
        ))["before"]

    totals = F.transform(_runs(sizes), lambda run: F.aggregate(run, zero, lambda total, x: total + x))
    placed = F.arrays_zip(_runs(sizes).alias("run"), summed(totals).alias("start"))
    return F.flatten(F.transform(
        placed, lambda x: F.transform(summed(x["run"]), lambda before: before + x["start"])
    ))


def _with_seeds(candidates: str, spans: str) -> Column:
    """The candidates, each with the kind of a span that overlaps it, or NULL."""

    def overlap(s: Column, start: Column, end: Column) -> Column:
        return (s["start"] < end) & (s["end"] > start)

    near = F.transform(_runs(candidates), lambda run: F.struct(run.alias("run"), F.filter(
        spans, lambda s: overlap(s, run[0]["start"], F.element_at(run, -1)["end"])
    ).alias("spans")))
    return F.flatten(F.transform(near, lambda x: F.transform(x["run"], lambda c: c.withField("kind", F.array_min(
        F.transform(F.filter(x["spans"], lambda s: overlap(s, c["start"], c["end"])), lambda s: s["kind"])
    )))))


def _matches(docs: DataFrame, name: str, pattern: str, quick: Column) -> DataFrame:
    """Add the column ``name`` with all matches and where they stand.

    Each is (start, end, hit, before, after), the last two being up to 40 characters around it.
    ``quick`` rules out most texts cheaply.
    """
    hits, gaps, steps, sums = (f"_{name}_{part}" for part in ("hits", "gaps", "steps", "sums"))
    none = F.array().cast("array<string>")
    found = docs.withColumn(
        hits, F.when(quick, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(none)
    ).withColumn(gaps, F.when(F.size(hits) > 0, F.split("_text", pattern, -1)).otherwise(none))
    sizes = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda hit, gap: (F.length(hit) + F.length(gap)).cast("long"))
    rows = F.arrays_zip(
        F.col(hits).alias("hit"), F.slice(gaps, 1, F.size(hits)).alias("gap"),
        F.slice(gaps, 2, F.size(hits)).alias("next"), F.col(sums).alias("sum"),
    )
    located = F.transform(rows, lambda x: F.struct(
        (x["sum"] + F.length(x["gap"])).alias("start"),
        (x["sum"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
        x["hit"].alias("hit"), F.right(x["gap"], F.lit(40)).alias("before"), F.substring(x["next"], 1, 40).alias("after"),
    ))
    return found.withColumn(steps, sizes).withColumn(sums, _sums_before(steps)).withColumn(
        name, located
    ).drop(hits, gaps, steps, sums)


def _valid(kind: str) -> Column:
    """Spans of the valid matches in the column named after a kind."""
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(
        F.filter(kind, lambda x: _passes(kind, x["hit"])),
        lambda x: F.struct(number, x["start"].alias("start"), x["end"].alias("end")),
    )


def base_spans(docs: DataFrame) -> DataFrame:
    """(id, digest, doc_id, spans, tokens) of every row of ``docs(doc_id, text)``.

    ``spans`` are the valid matches of the fixed patterns as (rank of kind, start, end), in code
    points with the end exclusive.  ``candidates`` are all possible identifiers with the text around them.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("_text")
    ).withColumn("_digit", F.col("_text").rlike("[0-9]"))
    quick = {"email": F.contains("_text", F.lit("@")), "phone": F.col("_digit") & F.contains("_text", F.lit("+"))}
    for kind in KINDS:
        found = _matches(found, kind, PATTERNS[kind], quick.get(kind, F.col("_digit")))
    found = _matches(found, "candidates", CANDIDATE, F.col("_digit") | F.col("_text").rlike(r"@|[(\[]at[)\]]"))
    found = found.withColumn("spans", F.concat(*map(_valid, KINDS)))
    return found.select("doc_id", "digest", "spans", _with_seeds("candidates", "spans").alias("candidates"))


def trusted_contexts(graph: DataFrame) -> DataFrame:
    """(context, kind) of the patterns that surround identifiers of one kind and hardly anything else.

    ``graph`` has one row for each candidate in each context: ``token``, ``context``, ``kind`` (NULL
    where no fixed pattern matches) and ``like``, the kinds that it resembles.
    """
    known = graph.where("kind is not null").groupBy("token").agg(F.min("kind").alias("known"))
    trusted, n = None, 0
    while True:
        links = graph.join(known, "token", "left")
        of_kind = [F.count_if(F.col("known") == k).alias(f"of{k}") for k in range(len(KINDS))]
        against = [
            F.count_if(F.when(F.col("known").isNull(), ~F.array_contains("like", k)).otherwise(F.col("known") != k))
            .alias(f"not{k}") for k in range(len(KINDS))
        ]
        most = F.greatest(*(
            F.struct(F.col(f"of{k}").alias("n"), F.lit(k).alias("kind"), F.col(f"not{k}").alias("against"))
            for k in range(len(KINDS))
        ))
        found = links.groupBy("context").agg(*of_kind, *against).select("context", most.alias("most")).where(
            (F.col("most.n") >= SUPPORT) & (F.col("most.n") >= TRUST * (F.col("most.n") + F.col("most.against")))
        ).select("context", "most.kind")
        if trusted is not None:  # a pattern stays trusted, so the search ends
            found = trusted.union(found.join(trusted, "context", "left_anti"))
        trusted, before = stored(found, "trusted"), n
        n = trusted.count()
        if n == before:
            return trusted
        reached = graph.where("kind is null").join(trusted.withColumnRenamed("kind", "as"), "context").where(
            F.array_contains("like", F.col("as"))
        )
        known = stored(
            graph.where("kind is not null").select("token", "kind").union(reached.select("token", "as"))
            .groupBy("token").agg(F.min("kind").alias("known")),
            "known",
        )


def learned_spans(found: DataFrame) -> DataFrame:
    """(doc_id, digest, added): identifiers in trusted contexts that the fixed patterns miss.

    A candidate is added only where its own context is trusted, for a kind that it resembles.
    """
    word, edge = r"[^\s\"'=:,;<>()\[\]]", r"[\s\"'=:,;<>()\[\]]"
    hit = F.col("mention.hit")
    mentions = found.select("doc_id", "digest", F.explode("candidates").alias("mention")).select(
        "doc_id", "digest", "mention.start", "mention.end",
        F.when(hit.rlike("[A-Za-z]"), F.lower(hit)).otherwise(F.regexp_replace(hit, "[^0-9]", "")).alias("token"),
        "mention.kind",
        F.array_compact(F.array(*(F.when(_resembles(kind, hit), k) for k, kind in enumerate(KINDS)))).alias("like"),
        F.array(
            F.concat(F.lit("<"), F.lower(F.regexp_extract("mention.before", rf"({word}*{edge}*)$", 1))),
            F.concat(F.lit(">"), F.lower(F.regexp_extract("mention.after", rf"^({edge}*{word}*)", 1))),
        ).alias("contexts"),
    )
    mentions = stored(mentions, "mentions")
    linked = mentions.withColumn("context", F.explode("contexts")).where("length(trim(context)) > 1")
    graph = stored(
        linked.groupBy("token", "context").agg(F.min("kind").alias("kind"), F.first("like").alias("like")), "graph"
    )
    trusted = trusted_contexts(graph).withColumnRenamed("kind", "as")
    return linked.where("kind is null").join(trusted, "context").where(F.array_contains("like", F.col("as"))).groupBy(
        "doc_id", "digest", "start", "end"
    ).agg(F.min("as").alias("kind")).groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("added")
    )


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, base, spans) of every row of ``docs(doc_id, text)``.

    ``base`` holds the spans of the fixed patterns and ``spans`` these and the learned ones, both
    as (kind, start, end) sorted by kind and start; ``kind`` is the place in ``KINDS``.  A NULL text
    counts as empty.  ``digest`` is a hash of the text.
    """
    found = stored(base_spans(docs), "base_spans")
    added = learned_spans(found).withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    same = found["doc_id"].eqNullSafe(added["_id"]) & (found["digest"] == added["_digest"])
    return found.join(added, same, "left").select(
        "doc_id", "digest", F.array_sort("spans").alias("base"),
        F.array_sort(F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.concat("spans", "added"))).alias("spans"),
    )


def counted(spans: str, kind: str) -> Column:
    """Number of spans of one kind, named ``n_`` and the kind."""
    own = F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))
    return F.size(own).cast("long").alias(f"n_{kind}")


def joined_spans(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def without_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by the name of its kind, such as ``<EMAIL>``.

    Needs doc_id and text; all columns stay, and ``n_chars``, where present, is counted anew.
    Spans that overlap are replaced together by the first one's name.  A NULL text stays.
    """
    spans = private_spans(docs).where(F.size("spans") > 0).groupBy("doc_id", "digest").agg(F.first("spans").alias("spans"))
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    spans = spans.withColumn("spans", in_order)
    text, found = docs["text"], spans["spans"]
    names = F.array(*(F.lit(f"<{x.upper()}>") for x in KINDS))

    def mask(block: Column, number: Column) -> Column:
        """A block of the text; a span that began in an earlier one has been named there."""
        first = (number * BLOCK).cast("long")
        last = first + F.length(block)

        def part(start: Column, end: Column) -> Column:
            return F.substring(block, (start - first + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

        def add(state: Column, s: Column) -> Column:
            new = F.concat(state["out"], part(state["at"], s["start"]), F.element_at(names, s["kind"] + 1))
            return F.struct(
                F.greatest(state["at"], s["end"]).alias("at"),
                F.when(s["start"] >= state["at"], new).otherwise(state["out"]).alias("out"),
            )

        inside = F.filter(found, lambda s: (s["start"] < last) & (s["end"] > first))
        start = F.struct(first.alias("at"), F.lit("").alias("out"))
        return F.aggregate(inside, start, add, lambda x: F.concat(
            x["out"], F.when(x["at"] < last, part(x["at"], last)).otherwise("")
        ))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    masked = F.array_join(F.transform(blocks, mask), "")
    same = docs["doc_id"].cast("long").eqNullSafe(spans["doc_id"]) & (F.xxhash64(text) == spans["digest"])
    new = {"text": F.when(found.isNull(), text).otherwise(masked)}
    out = docs.join(spans, same, "left").select(*(new.get(c, docs[c]).alias(c) for c in docs.columns))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
