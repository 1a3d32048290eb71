"""Secrets in texts: known shapes by pattern, unknown ones by tests of randomness.

Everything runs as DataFrame expressions. Long tokens outside the known shapes go
through a battery of tests for random characters: even use of the alphabet
(chi-squared), runs above and below its middle, and correlation of neighbours, each
over the alphabet of the token's inferred encoding. Ordinary long words of the same
corpus, put through the same battery, show how random plain writing can look. A
token's chance of a false discovery follows from them, and the Benjamini-Hochberg
rule, applied per encoding and length band, bounds the share of false discoveries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load

# Kind, pattern, shortest match, and the group whose length counts (0: the whole match).
KNOWN_SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    ("hex", r"[0-9a-f]+", 16, 0),
)
# An equals sign belongs to a token as padding at its end only; elsewhere it parts a name from a value.
LONG_TOKEN = r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
# Encodings and their alphabets, in the order in which they are inferred.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FALSE_DISCOVERY_RATE = 0.01
# Ordinary long words that a fixed model of plain writing stands for, beside those of the corpus.
MODEL_WORDS = 200
# Randomness is compared in steps of a tenth of a power of ten, down to 1e-20.
STEPS_PER_POWER, LAST_STEP = 10, 200
# Tokens are banded by eight characters of length; the last band is open.
BAND_WIDTH, LAST_BAND = 8, 16
SPAN = "array<struct<start:int,stop:int,kind:string,rank:int>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs ``start, stop, found``, in code points."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    none = F.from_json(F.lit('{"at":0,"out":[]}'), "at int, out array<struct<start:int,stop:int,found:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        stop = start + F.char_length(pair["found"])
        one = F.array(F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("found")))
        return F.struct(stop.alias("at"), F.concat(state["out"], one).alias("out"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("found"))
    walked = F.aggregate(pairs, none, step)["out"]
    return F.when(text.rlike(pattern), walked).otherwise(none["out"])


def known_spans(text: Column, rank: int) -> Column:
    """Spans of one known shape; matches that are too short use up their characters and are dropped.

    A run of hexadecimal digits or of an access key's characters is matched whole or
    not at all, so asking for its shortest length in the pattern finds the same spans.
    """
    kind, pattern, shortest, group = KNOWN_SHAPES[rank]
    if group == 0:
        head = pattern.removesuffix("+").partition("[")[0]
        found = matches(text, pattern.removesuffix("+") + "{%d,}" % (shortest - len(head)))
    else:
        found = F.filter(matches(text, pattern), lambda m: F.char_length(F.regexp_extract(m["found"], pattern, group)) >= shortest)
    return F.transform(found, lambda m: F.struct(m["start"], m["stop"], F.lit(kind).alias("kind"), F.lit(rank).alias("rank"))).cast(SPAN)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a logistic approximation good to 0.0002."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return _let(bounded, lambda x: 1 / (1 + F.exp(0.07056 * x * x * x + 1.5976 * x)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def randomness(token: Column, alphabet: Column) -> Column:
    """Probability that evenly drawn characters of ``alphabet`` look as uneven as ``token``.

    Near zero for words and names, evenly spread over 0 to 1 for random characters.
    Short tokens can't fill the alphabet, so its use is tested by quarters as well as
    by characters. The tests' probabilities are combined by Fisher's method.
    """
    n, k = F.char_length(token).cast("double"), F.char_length(alphabet).cast("double")
    quarters = F.concat(*(F.repeat(F.lit(q), F.floor(k / 4).cast("int")) for q in "0123"))
    quarters = F.call_function("translate", token, alphabet, quarters)
    return _let(F.struct(token.alias("token"), alphabet.alias("alphabet"), n.alias("n"), k.alias("k"), quarters.alias("quarters")), _battery)


def _battery(v: Column) -> Column:
    token, alphabet, n, k = v["token"], v["alphabet"], v["n"], v["k"]
    characters = F.split(token, "")

    # Sum of squared character counts, over the sorted characters run by run.
    none = F.struct(F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"))
    add = lambda s, c: F.struct(c.alias("last"), F.when(c == s["last"], s["run"] + 1).otherwise(1).alias("run"), (s["sum"] + F.when(c == s["last"], 2 * s["run"] + 1).otherwise(1)).alias("sum"))
    squares = F.aggregate(F.array_sort(characters), none, add, lambda s: s["sum"])
    # A character outside the alphabet is as uneven as can be.
    foreign = F.char_length(F.call_function("translate", token, alphabet, F.lit("")))
    even = _upper_tail((squares * k / n - n + foreign * n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))

    in_quarter = [n - F.char_length(F.replace(v["quarters"], F.lit(q), F.lit(""))) for q in "0123"]
    spread_out = 4 * sum(c * c for c in in_quarter) / n - n
    # Wilson and Hilferty's normal form of a chi-squared value with three degrees of freedom.
    by_quarter = _upper_tail((F.cbrt(F.greatest(F.lit(0.0), spread_out) / 3) - 25 / 27) / (2 / 27) ** 0.5)

    sides = F.translate(v["quarters"], "0123", "0011")
    high = F.char_length(F.replace(sides, F.lit("0"), F.lit(""))).cast("double")

    def runs_test(both: Column) -> Column:
        spread = F.sqrt(F.greatest(F.lit(1e-9), both * (both - n) / (n * n * (n - 1))))
        return 2 * _upper_tail(F.abs((F.regexp_count(sides, F.lit("0+|1+")) - both / n - 1) / spread))

    def serial_test(values: Column) -> Column:
        neighbours = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: a * b)
        total = F.aggregate(neighbours, F.lit(0.0), lambda s, x: s + x)
        return 2 * _upper_tail(F.abs(total / ((k * k - 1) / 12) / F.sqrt(n - 1)))

    runs = _let(2 * high * (n - high), runs_test)
    serial = _let(F.transform(characters, lambda c: F.instr(alphabet, c) - (k + 1) / 2), serial_test)
    logs = -sum(F.log(F.least(F.lit(1.0), p)) for p in (even, by_quarter, runs, serial))
    return _let(logs, lambda x: F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6))


def _encoding(token: Column) -> Column:
    """The inferred encoding, ``word`` for letters in ordinary case, or null for anything else."""
    token = F.rtrim(token, F.lit("="))
    digit, lower, upper = (token.rlike(p) for p in ("[0-9]", "[a-z]", "[A-Z]"))
    return (
        F.when(token.rlike("^[A-Za-z]?[a-z]+$"), "word")
        .when(digit & (lower | upper) & token.rlike("^([0-9a-f]+(-[0-9a-f]+)*|[0-9A-F]+(-[0-9A-F]+)*)$"), "hex")
        .when(digit & upper & token.rlike("^[A-Z0-9]+$"), "upper")
        .when(digit & lower & token.rlike("^[a-z0-9]+$"), "lower")
        .when(upper & lower & token.rlike("^[A-Za-z]+$"), "letters")
        .when(digit & upper & lower, "base64")
    )


def _tested(token: Column, encoding: Column) -> Column:
    """Step of randomness under ``encoding``: 0 for perfectly random, larger for less random."""
    plain = F.rtrim(F.translate(token, "-_", "+/"), F.lit("="))
    plain = F.when(encoding == "hex", F.lower(F.replace(plain, F.lit("+"), F.lit("")))).when(encoding == "upper", F.upper(plain)).otherwise(plain)
    alphabet = F.coalesce(*(F.when(encoding == e, F.lit(a)) for e, a in ALPHABETS.items()))
    step = F.floor(-F.log10(F.greatest(F.lit(1e-300), randomness(plain, alphabet))) * STEPS_PER_POWER)
    return F.greatest(F.lit(0), F.least(F.lit(LAST_STEP), step)).cast("int")


def _band(token: Column) -> Column:
    return F.least(F.lit(LAST_BAND), F.floor(F.char_length(token) / BAND_WIDTH)).cast("int")


def _plain_chance(encoding: str, step: int) -> float:
    """Share of ordinary long words that look random up to ``step``, by a fixed model.

    Fitted to prose: the share grows with the cube of the steps, and is one in a
    hundred at 25 steps. Against alphabets of one case, which plain words fill more
    evenly, that share is reached at 10.
    """
    return min(1.0, 0.01 * ((step + 1) / (10 if encoding in ("upper", "lower") else 25)) ** 3)


def discovery_limits(texts: DataFrame, text_col: str = "text") -> dict[tuple[str, int], int]:
    """The largest step of randomness that counts as a discovery, by encoding and length band.

    A first pass over the texts counts candidates and ordinary words by encoding,
    band and step. That table has at most ``5 * 17 * 201`` rows for any corpus. Words
    of a band are compared with candidates of the same and longer bands, since longer
    plain text only looks less random. A fixed number of words that follow a model are
    counted with them, so a corpus with few or no long words has limits too. Bands
    without a limit have no discoveries.
    """
    tokens = texts.select(F.explode(F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(LONG_TOKEN), 0)).alias("token"))
    tokens = tokens.withColumn("encoding", _encoding(F.col("token"))).where("encoding is not null")
    tests = F.explode(
        F.when(F.col("encoding") == "word", F.array(*map(F.lit, ALPHABETS))).otherwise(F.array("encoding"))
    )
    tokens = tokens.select("token", (F.col("encoding") == "word").alias("plain"), tests.alias("encoding"))
    step = _tested(F.col("token"), F.col("encoding"))
    counted = tokens.groupBy("encoding", "plain", _band(F.col("token")).alias("band"), step.alias("step")).count().collect()

    limits = {}
    for encoding in ALPHABETS:
        rows = [r for r in counted if r["encoding"] == encoding]
        for band in range(LAST_BAND + 1):
            words = [(r["step"], r["count"]) for r in rows if r["plain"] and r["band"] <= band]
            tested = [(r["step"], r["count"]) for r in rows if not r["plain"] and r["band"] == band]
            all_words, all_tested = sum(n for _, n in words), sum(n for _, n in tested)
            for step, _ in sorted(tested, reverse=True):
                chance = (MODEL_WORDS * _plain_chance(encoding, step) + sum(n for s, n in words if s <= step)) / (MODEL_WORDS + all_words)
                if chance * all_tested <= FALSE_DISCOVERY_RATE * sum(n for s, n in tested if s <= step):
                    limits[encoding, band] = step
                    break
    return limits


def random_spans(text: Column, limits: dict[tuple[str, int], int]) -> Column:
    """Spans of tokens that the battery tells from ordinary writing."""
    if not limits:
        return F.array().cast(SPAN)

    limit_of = F.create_map(*(F.lit(x) for (encoding, band), step in limits.items() for x in (f"{encoding}{band}", step)))

    def discovered(m: Column) -> Column:
        limit = lambda encoding: F.element_at(limit_of, F.concat(encoding, _band(m["found"])))
        return _let(_encoding(m["found"]), lambda e: F.coalesce(F.when(limit(e).isNotNull(), _tested(m["found"], e) <= limit(e)), F.lit(False)))

    found = F.filter(matches(text, LONG_TOKEN), discovered)
    return F.transform(found, lambda m: F.struct(m["start"], m["stop"], F.lit("random").alias("kind"), F.lit(len(KNOWN_SHAPES)).alias("rank"))).cast(SPAN)


def secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with columns ``known_spans`` and ``secret_spans`` added.

    Both are arrays of ``start, stop, kind, rank`` in code points, end exclusive, by
    start and then rank. ``secret_spans`` holds the known spans and, of the tokens
    that look random, those that touch no known span. A null or empty text has none.
    Repeated rows are scanned alike; an empty table gives an empty result.
    """
    limits = discovery_limits(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_kind = [f"_spans_{kind}" for kind, *_ in KNOWN_SHAPES]
    out = docs.withColumns({name: known_spans(text, i) for i, name in enumerate(by_kind)} | {"_spans_random": random_spans(text, limits)})
    in_order = lambda spans: F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]))
    out = out.withColumn("known_spans", in_order(F.concat(*by_kind)))
    apart = F.filter("_spans_random", lambda r: ~F.exists("known_spans", lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    return out.withColumn("secret_spans", in_order(F.concat("known_spans", apart))).drop(*by_kind, "_spans_random")


def spelled(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts per known kind, a digest of the known spans, and all spans."""
    found = secret_spans(load(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in KNOWN_SHAPES),
        F.sha2(spelled("known_spans"), 256).alias("base_sha256"),
        spelled("secret_spans").alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``n_chars``, if there, counted anew.

    All rows, repeated ones too, columns and texts without secrets stay as they are.
    Overlapping spans become one mask. Null and empty texts stay null and empty.
    """
    # Only the text stands beside the packed row, so no column can clash with the spans.
    found = secret_spans(docs.select("text", F.struct("*").alias("row")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(before, F.lit(mask))).otherwise("")
        return F.struct(F.concat(state["out"], more).alias("out"), F.greatest(state["at"], span["stop"]).alias("at"))

    done = F.aggregate("secret_spans", start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text"))))
    cleaned = found.select("row", (F.size("secret_spans") > 0).alias("masked"), F.when(F.size("secret_spans") > 0, done).otherwise(F.col("text")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        count = F.when(F.col("masked"), F.char_length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = count.cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
