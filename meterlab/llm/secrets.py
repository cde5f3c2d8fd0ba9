"""Secret scan with corpus-wide ownership frequency, in built-in Spark functions only.

Secret-like strings are found in every text. Across the corpus, the hash of each one is counted by
distinct owners and repositories: a string that many owners carry is a copied example, one that
stays with its owner looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.columns import let

#: Kinds in the order in which they are listed: pattern, group of the secret itself, its least length.
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # Reported only where it stays with few owners and no kind above covers it.
    "opaque": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE_KINDS = ["assign", "access", "hex"]

_OPEN, _CLOSE = "\x01", "\x02"
_SPAN = "struct<start:int,rank:int,end:int,kind:string,digest:bigint>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of a kind's matches, in code points.

    The matches are marked with two control characters; the lengths of the pieces between them
    then give the positions.
    """
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)
    pieces = F.split(F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN, -1)

    def add(found: Column, piece: Column) -> Column:
        match = F.substring_index(piece, _CLOSE, 1)
        secret = F.regexp_extract(match, pattern, group) if group else match
        end = found["at"] + F.length(match)
        span = F.struct(
            found["at"].alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(secret).alias("digest"),
        )
        longer = F.concat(found["spans"], F.array(span).cast(f"array<{_SPAN}>"))
        fits = F.length(secret) >= least
        if kind == "opaque":  # letters alone are a long word, digits alone a number
            fits = fits & secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
        spans = F.when(fits, longer).otherwise(found["spans"])
        return F.struct((found["at"] + F.length(piece) - 1).alias("at"), spans.alias("spans"))

    def collect(pieces: Column) -> Column:
        none = F.array().cast(f"array<{_SPAN}>").alias("spans")
        start = F.struct(F.length(pieces[0]).alias("at"), none)
        return F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, add, lambda found: found["spans"])

    return let(pieces, collect)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``candidates``: all secret-like spans of each text, by start and kind; none for a null."""
    marked = F.translate(F.coalesce(F.col(text), F.lit("")), _OPEN + _CLOSE, "\x03\x03")
    found = let(marked, lambda marked: F.array_sort(F.concat(*(_spans(marked, k) for k in KINDS))))
    return docs.withColumn("candidates", found)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: tuple[str, ...] = ("source", "lang"),
    id_column: str = "doc_id",
    max_owners: int = 2,
) -> DataFrame:
    """Find secrets in every text and judge them by how many owners and repositories carry them.

    One row per input row: counts of the base kinds, ``base_sha256`` over their spans, ``spans``
    with those that the frequencies add, ``n_live`` spans carried by at most ``max_owners``
    owners, ``n_examples`` spans carried by more. Null and empty texts have no spans; a null
    owner counts as one owner. ``repository`` names the columns that together tell repositories
    apart.
    """
    named = docs.select(
        F.col(id_column),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.xxhash64(*repository).alias("repository"),
        "text",
    )
    found = find_candidates(named).drop("text").checkpoint()
    found = found.withColumn("row", F.xxhash64(id_column, "candidates"))
    carried = found.select("row", "owner", "repository", F.explode("candidates").alias("span"))
    carriers = carried.select("span.digest", "owner", "repository").distinct()
    frequency = carriers.groupBy("digest").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    judged = (
        carried.select("row", "span", "span.digest").distinct().join(frequency, "digest")
        .groupBy("row")
        .agg(F.collect_list(F.struct("span.*", "owners", "repositories")).alias("judged"))
    )
    base = F.filter("candidates", lambda s: s["kind"].isin(BASE_KINDS))

    def reported(span: Column) -> Column:
        covered = F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return span["kind"].isin(BASE_KINDS) | ((span["owners"] <= max_owners) & ~covered)

    spans = F.array_sort(F.filter(F.coalesce("judged", F.array()), reported))

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    live = F.size(F.filter("found", lambda s: s["owners"] <= max_owners)).cast("long")
    return found.join(judged, "row", "left").withColumn("found", spans).select(
        id_column,
        *map(count, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        live.alias("n_live"),
        (F.size("found") - live).alias("n_examples"),
    )
