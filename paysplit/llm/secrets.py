"""Secrets in texts: known forms, and strings that look random to a character model.

Two Markov models of neighbouring characters, one of random strings and one of ordinary identifiers, are
trained from labelled strings.  A string is taken for a secret when the random model explains it
better by a wide margin (the log-likelihood ratio).  The known forms are found by pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that the models tell apart; all others share one code.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
SAMPLE_DOCUMENTS = 2000
# Known forms in the order in which spans are listed: pattern, group whose length counts, least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/=_-]{16,}"
# A candidate is a secret from this mean log-likelihood ratio for each pair of characters.  Names whose pairs of
# letters the samples lack stay below it.
MIN_RATIO = 2.0


@dataclass(frozen=True)
class CharacterModel:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary."""

    ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Mean ratio over the pairs of ``text``; positive for strings that look random."""
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        width = len(ALPHABET) + 1
        code = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        pairs = F.zip_with(F.slice(code, 1, F.length(text) - 1), F.slice(code, 2, F.length(text) - 1),
                           lambda a, b: F.get(table, a * width + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / (F.length(text) - 1)


def labelled_strings(documents: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(value, random): identifiers made of the words of at most ``sample_documents`` documents, and random keys.

    Three neighbouring words become a camel-case, snake-case or constant name, a dashed name or a path, with a
    number in some; a part of the identifiers are UUIDs and plain long words.  The random strings are digests of
    the same words in base 64, its capitals or its small letters, so they follow the alphabets of real keys and are
    the same on every run.  Digests in plain hexadecimal are a known form and no matter for the models.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Only ids are sorted; the texts are read for the chosen ones.
    chosen = docs.join(docs.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_documents), "id", "left_semi")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), F.lit(0)))
    phrases = (chosen.select(words.alias("w")).where(F.size("w") >= 3)
               .select(F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - 2), lambda i: F.slice("w", i, 3))).alias("w"))
               .distinct().withColumn("digest", F.sha2(F.array_join("w", " "), 256)))

    kind = F.pmod(F.xxhash64("w"), F.lit(8))
    lower = F.transform("w", F.lower)
    number = F.when(F.substring("digest", 1, 1) < "4", F.conv(F.substring("digest", 2, 3), 16, 10)).otherwise("")
    camel = F.array_join(F.transform("w", F.initcap), "")
    uuid = F.regexp_replace(F.substring("digest", 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    identifier = (F.when(kind == 0, uuid)
                  .when(kind == 1, F.get(F.array_sort("w", lambda a, b: F.length(b) - F.length(a)), F.lit(0)))
                  .when(kind == 2, F.concat(F.array_join(lower, "_"), number))
                  .when(kind == 3, F.concat(F.upper(F.array_join("w", "_")), number))
                  .when(kind == 4, F.concat(F.array_join(lower, "-"), number))
                  .when(kind == 5, F.concat(F.lit("/"), F.array_join(lower, "/"), number))
                  .when(kind == 6, F.concat(F.lower(F.substring(camel, 1, 1)), F.substring(camel, 2, 1000), number))
                  .otherwise(F.concat(camel, number)))
    coded = F.substring(F.base64(F.unhex("digest")), 1, 40)
    key = F.when(kind % 4 == 0, F.upper(coded)).when(kind % 4 == 1, F.lower(coded)).otherwise(coded)
    return phrases.select(identifier.alias("value"), F.lit(False).alias("random")).distinct().unionByName(
        phrases.select(key.alias("value"), F.lit(True).alias("random")))


def train(samples: DataFrame) -> CharacterModel:
    """The model of labelled strings (value, random); null values are passed over.

    At most two counts for each pair of the alphabet reach the driver, however many samples there are.
    """
    import math

    width = len(ALPHABET) + 1
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = samples.where(F.length("value") > 1).select("random", codes.alias("c")).select(
        "random", F.explode(F.zip_with(F.slice("c", 1, F.size("c") - 1), F.slice("c", 2, F.size("c") - 1),
                                       lambda a, b: a * width + b)).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in
              pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    logs = {}
    for label in (True, False):
        rows = [sum(counts.get((label, a * width + b), 0) for b in range(width)) for a in range(width)]
        logs[label] = [math.log((counts.get((label, a * width + b), 0) + 0.5) / (rows[a] + 0.5 * width))
                       for a in range(width) for b in range(width)]
    return CharacterModel(tuple(r - o for r, o in zip(logs[True], logs[False])))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """(start, end, value) of all matches, in characters; value is the wanted group."""
    regex = F.lit(pattern)
    between = F.transform(F.split(text, pattern), F.length)
    whole = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    places = F.zip_with(F.slice(between, 1, F.size(whole)), whole, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    found = F.zip_with(places, F.regexp_extract_all(text, regex, F.lit(group)), lambda x, value: F.struct(
        x["gap"].alias("gap"), x["size"].alias("size"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        return F.struct((begin + x["size"]).alias("at"), F.array_append(state["spans"], F.struct(
            begin.alias("start"), (begin + x["size"]).alias("end"), x["value"].alias("value"))).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*FORMS, "random")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, model: CharacterModel, id_col: str = "doc_id", text_col: str = "text",
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """Secrets of every text, in characters from 0, ends exclusive.

    Returns doc_id; n_assign, n_access and n_hex (known forms); base_sha256 (digest of their listing); spans
    (all spans as kind:start:end in text order, those of the model as ``random``).  The model's spans never
    overlap known ones.  A null or empty text has none.  One row for each input row.
    """
    def long_enough(least: int):
        return lambda s: F.length(s["value"]) >= least

    def of_kind(number: int):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"))

    text = F.col("text")
    docs = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    for number, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found = F.filter(_matches(text, pattern, group), long_enough(least))
        docs = docs.withColumn(kind, F.transform(found, of_kind(number)))
    docs = docs.withColumn("base", F.array_sort(F.concat(*FORMS)))
    new = F.filter(_matches(text, CANDIDATE), lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & (model.score(s["value"]) >= min_ratio))
    docs = docs.withColumn("random", F.transform(new, of_kind(len(FORMS))))
    return docs.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "random"))).alias("spans"))
