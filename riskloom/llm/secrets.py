"""Secret scans that tell live credentials from widely copied examples.

Patterns find candidates inside each document; what decides between a leaked
key and one that every tutorial repeats is the corpus: how many repositories
and owners hold the same value. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored

#: The certain kinds, in the order in which spans of one start are listed.
BASE_KINDS = ("assign", "access", "hex")
#: What a value looks like that no keyword or prefix gives away.
GENERIC_KIND = "token"

#: Kind: pattern, the group that holds the value, its least length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of hexadecimal digits are found whole, so the length may stand in the pattern.
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "token": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+", 0, 24),
}

#: Code points in a piece of a text that is cut up to be masked.
PIECE = 4096
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3


def matches(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``matches``: what the patterns find in its whole texts, kind by
    kind in text order. Each match has its ``rank`` in ``PATTERNS``, its
    ``length``, the ``gap`` of text before it and, if it counts, its value's
    SHA-256 as ``hash``; the value itself is not kept."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.withColumns(
        {f"_found_{k}": F.regexp_extract_all(whole, F.lit(p), F.lit(0)) for k, (p, _, _) in PATTERNS.items()}
    )

    def listed(rank: int, kind: str) -> Column:
        pattern, group, least = PATTERNS[kind]
        match = F.col(f"_found_{kind}")
        value = F.regexp_extract_all(whole, F.lit(pattern), F.lit(group)) if group else match
        # The text after the last match is one gap more than there are matches.
        gaps = F.slice(F.split(whole, pattern, -1), F.lit(1), F.size(match))

        def described(x: Column) -> Column:
            counts = F.length(x["value"]) >= least
            if kind == GENERIC_KIND:
                counts = counts & x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")
            return F.struct(
                F.lit(rank).alias("rank"),
                F.length(x["gap"]).alias("gap"),
                F.length(x["match"]).alias("length"),
                F.when(counts, F.sha2(x["value"], 256)).alias("hash"),
            )

        parts = F.arrays_zip(match.alias("match"), value.alias("value"), gaps.alias("gap"))
        return F.when(F.size(match) > 0, F.transform(parts, described)).otherwise(F.array())

    made = found.withColumn("matches", F.concat(*(listed(rank, k) for rank, k in enumerate(PATTERNS))))
    return made.select(*(F.col(f"`{c}`") for c in df.columns if c != "matches"), "matches")


def spans(scanned: DataFrame) -> DataFrame:
    """One row per span of the texts in ``scanned`` (``row``, ``repository``,
    ``owner``, ``matches``), without generic tokens that overlap a base span.

    Running sums over a text's matches give their places, and running bounds
    over its base spans tell what overlaps them: one sorted pass each, however
    many matches a text has."""
    each = scanned.where(F.size("matches") > 0).select("row", "repository", "owner", F.posexplode("matches").alias("i", "x"))
    each = each.select("row", "repository", "owner", "i", "x.*").repartition("row")
    so_far = Window.partitionBy("row", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        each.withColumn("stop", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
        .withColumn("start", F.col("stop") - F.col("length"))
        .where("hash is not null")
    )
    generic = F.col("rank") == list(PATTERNS).index(GENERIC_KIND)
    up_to_here = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    bounded = placed.withColumns(
        {
            "reached": F.max(F.when(~generic, F.col("stop"))).over(up_to_here),
            "next": F.min(F.when(~generic, F.col("start"))).over(from_here),
        }
    )
    overlaps = F.coalesce(F.col("reached") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("stop"), F.lit(False))
    return bounded.where(~(generic & overlaps)).select("row", "repository", "owner", "rank", "start", "stop", "hash")


def ownership(candidates: DataFrame) -> DataFrame:
    """Per ``hash``: ``n_repositories`` and ``n_owners`` that hold the value. A
    value repeated in one repository or by one owner counts once there; each
    step sums before it shuffles, so one hot value is many small rows."""
    return (
        candidates.groupBy("hash", "owner", "repository")
        .agg(F.lit(1).alias("held"))
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("hash")
        .agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def find_secrets(
    df: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The ``keep`` columns of ``df`` (all when None) and ``secrets``: per row an
    array of spans (code points, ``stop`` exclusive) by start, then kind, with the value's
    SHA-256, ``n_repositories``, ``n_owners``, ``live`` and ``reached``, where the
    spans before it end.

    Spans of the base kinds always stay. A generic token is reported only when
    it is live, that is when fewer than ``EXAMPLE_OWNERS`` owners hold it, and
    lies in no base span. Null texts hold nothing, null owners are one owner,
    repeated rows each get their spans, an existing ``secrets`` column is
    replaced, an empty table gives an empty table.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c != "secrets"]
    named = df.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.col(text).alias("text"),
    )
    scanned = stored(
        matches(named).select("kept", "repository", "owner", "matches", F.monotonically_increasing_id().alias("row")),
        "secret-candidates",
    )
    single = spans(scanned)
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    judged = (
        single.join(ownership(single), "hash")
        .withColumn("live", F.col("n_owners") < EXAMPLE_OWNERS)
        .withColumn("kind", F.get(F.array(*map(F.lit, PATTERNS)), F.col("rank")))
        .where(F.col("live") | (F.col("kind") != GENERIC_KIND))
        .withColumn("reached", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "rank", "stop", "kind", "hash", "n_repositories", "n_owners", "live", "reached")
                )
            ).alias("secrets")
        )
    )
    kind = judged.schema["secrets"].dataType
    marked = scanned.where(F.size("matches") > 0).join(judged, "row", "left").select("kept", "secrets")
    clean = scanned.where(F.size("matches") == 0).select("kept", F.lit(None).cast(kind).alias("secrets"))
    return marked.unionByName(clean).select("kept.*", F.coalesce("secrets", F.array().cast(kind)).alias("secrets"))


def secret_digests(found: DataFrame) -> DataFrame:
    """One row per document: counts of the base kinds, SHA-256 of their spans,
    all spans as text, and how many values are live and how many copied examples."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != GENERIC_KIND)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda x: ~x["live"])).cast("long").alias("n_examples"),
    )


def mask_secrets(df: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text") -> DataFrame:
    """``df`` with every secret in ``text`` replaced: live ones by ``[secret]``,
    copied examples by ``[example secret]``. Overlapping spans are replaced
    together. Texts without a secret, null ones included, stay as they are."""
    found = find_secrets(df, repository, owner, text)

    def masked(pieces: Column) -> Column:
        """The text from its pieces, so that no span searches it from the start."""

        def part(start: Column, stop: Column) -> Column:
            first, last = (F.floor(x / PIECE).cast("int") for x in (start, stop))
            head = F.substr(F.get(pieces, first), start % PIECE + 1, F.when(first == last, stop - start).otherwise(F.lit(PIECE)))
            between = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
            tail = F.when(first < last, F.substr(F.get(pieces, last), F.lit(1), stop % PIECE))
            return F.concat(F.coalesce(head, F.lit("")), between, F.coalesce(tail, F.lit("")))

        def labelled(x: Column) -> Column:
            label = F.when(x["live"], F.lit("[secret]")).otherwise(F.lit("[example secret]"))
            return F.concat(part(x["reached"], x["start"]), label)

        apart = F.filter("secrets", lambda x: x["start"] >= x["reached"])
        end = F.array_max(F.transform("secrets", lambda x: x["stop"]))
        return F.concat(F.array_join(F.transform(apart, labelled), ""), part(end, F.length(text)))

    pieces = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    # As a lambda's argument the pieces are cut once a text, not once a span.
    whole = F.get(F.transform(F.array(pieces), masked), F.lit(0))
    return found.withColumn(text, F.when(F.size("secrets") > 0, whole).otherwise(F.col(text))).drop("secrets")
