r"""Personal data in texts, by patterns and weakly supervised labelling, in Spark's own functions.

E-mail addresses, IP addresses, card numbers and phone numbers have exact patterns. Secrets (access
tokens, keys, passwords) have not: most long strings of letters and digits are harmless, and so are many short ones
after a word like "key". So simple labellers vote on each such string for or against a secret, or abstain: some by its
shape, some by word lists, some by what stands before it. Expectation-maximisation estimates how reliable each labeller is from the agreement between
them over the whole corpus, without any marked examples. A classifier of the spans is then trained on the
resulting probabilities and decides which strings are secrets.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.tables import store

#: Pattern of each kind. A group that cannot match in another way is possessive, and a match starts where its run of
#: characters does or where the match before ended, so that long runs take linear time. Most characters of a text start no
#: match, so what rules out most of them comes first. ``\w`` stands for ASCII letters, digits and the underscore.
EMAIL = r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = ("email", "ip", "card", "phone")
#: Characters before a candidate that labellers may look at.
CONTEXT = 40
#: Words that announce a secret, and words that announce a harmless identifier.
SECRET_WORDS = ("token", "password", "passwd", "secret", "key", "apikey", "api_key", "bearer", "auth", "credential", "pwd")
HARMLESS_WORDS = ("commit", "sha", "md5", "checksum", "digest", "hash", "version", "build", "isbn", "doi", "uuid", "order")
#: Characters of which tokens and keys are made.
_RUN = r"[\w+/-]"
#: Strings that may be secrets: long ones with a digit anywhere, and any of four characters or more that a secret word and
#: ``=`` or ``:`` announce, up to a quote, a comma or the end of the sentence. Plain words after them are ordinary prose,
#: as in "the key: patience", unless they are in quotes or follow ``=`` at once.
LONG = rf"(?={_RUN}{{16}})[A-Za-z+/_-]*+[0-9]{_RUN}*+"
_SECRET = rf"(?i:{'|'.join(SECRET_WORDS)})[\"']?"
_VALUE = r"[^\s\"',;<>]{3,}[^\s\"',;<>.!?)]"
ANNOUNCED = (rf"(?<=[=:\s\"'])(?<=[=:]\s{{0,3}}[\"']?)(?<={_SECRET}\s{{0,3}}[=:]\s{{0,3}}[\"']?)"
             rf"(?:(?=[^\s\"',;<>]{{0,200}}?[0-9@#$%^&*+_~-][^\s\"',;<>]{{0,1}})|(?<={_SECRET}=)|(?<={_SECRET}\s{{0,3}}[=:]\s{{0,3}}[\"'])){_VALUE}")
#: Neither kind starts within a run of such characters.
CANDIDATE = rf"(?<!{_RUN})(?:{LONG}|{ANNOUNCED})"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def running(values: Column, combine) -> Column:
    """``combine`` of the first 1, 2, 3, ... elements of an array of whole numbers, in as many steps as its size has bits.

    Each step combines every element with the one 1, 2, 4, ... places before it, so long arrays take hardly longer than short ones
    per element.
    """
    size = F.size(values)
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(size, F.lit(1)).cast("double"))).cast("int"))

    def step(done: Column, k: Column) -> Column:
        apart = F.least(F.call_function("shiftleft", F.lit(1), k), F.size(done))
        before = F.concat(F.array_repeat(F.lit(None).cast("int"), apart), F.slice(done, F.lit(1), F.size(done) - apart))
        return F.zip_with(done, before, lambda a, b: F.coalesce(combine(a, b), a))

    return F.aggregate(steps, values, step)


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it: Spark repeats it in array functions otherwise."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: array of (start, end, match, before).

    Positions are code points, ``end`` exclusive; ``before`` holds up to ``CONTEXT`` characters that precede the match.
    """
    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(found, gaps, lambda m, gap: F.struct(
            m.alias("match"), F.length(m).alias("length"), (F.length(gap) + F.length(m)).alias("moved"), F.right(gap, F.lit(CONTEXT)).alias("before")))
        return _once(pairs, lambda p: F.zip_with(
            p, running(F.transform(p, lambda x: x["moved"]), lambda a, b: a + b), lambda x, end: F.struct(
                (end - x["length"]).alias("start"), end.alias("end"), x["match"].alias("match"), x["before"].alias("before"))))

    # Splitting searches the whole text again, so only texts with a match are split.
    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, F.array()).otherwise(placed(found)))


def apart_from(spans: Column, others: Column) -> Column:
    """Start and end of those ``spans`` that overlap none of ``others``; both are arrays of structs with ``start`` and ``end``.

    In the order of all starts, a span is free if no other before it ends after its start, and none after it starts before its end.
    """
    def marked(array: Column, other: bool) -> Column:
        return F.transform(array, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(other).alias("other")))

    merged = F.array_sort(F.concat(marked(others, True), marked(spans, False)))
    ended = running(F.transform(merged, lambda x: F.when(x["other"], x["end"]).otherwise(0)), F.greatest)
    ahead = F.reverse(running(F.reverse(F.transform(merged, lambda x: F.when(x["other"], x["start"]).otherwise(2**31 - 1))), F.least))
    free = F.filter(F.arrays_zip(merged, ended, ahead), lambda z: ~z["0"]["other"] & (z["1"] <= z["0"]["start"]) & (z["2"] >= z["0"]["end"]))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), marked(spans, False)).otherwise(F.transform(free, lambda z: z["0"]))


def _votes(match: Column, before: Column) -> list[Column]:
    """Votes of the labellers on a candidate: 2 for a secret, 0 against, 1 to abstain."""
    last = F.lower(before)

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 2).when(no, 0).otherwise(1)

    never, changes = F.lit(False), F.length(F.regexp_replace(match, "[0-9]+|[^0-9]+", "x"))
    return [
        vote(match.rlike("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[A-Za-z0-9+/]{40})$"), match.rlike("^[0-9]+$")),
        vote(changes >= 6, changes <= 2),
        vote(last.rlike(rf"(?:{'|'.join(SECRET_WORDS)})[^a-z]*$"), never),
        vote(never, last.rlike(rf"(?:{'|'.join(HARMLESS_WORDS)})[^a-z]*$")),
        vote(last.rlike("[=:]\\s*[\"']?$"), last.rlike("[a-z,.]\\s+$")),
    ]


def _features(match: Column, before: Column) -> list[Column]:
    """Features of a candidate for the classifier, each a small number from 0."""
    size, digits = F.length(match), F.length(_digits(match))
    return [
        F.least(F.floor(size / 8), F.lit(9)).cast("int"),
        F.floor(4 * digits / size).cast("int"),
        match.rlike("[A-Z]").cast("int") + 2 * match.rlike("[a-z]").cast("int"),
        match.rlike("[+/_-]").cast("int"),
        F.when(before.rlike("[\"'=:]$"), 2).when(before.rlike("\\s$"), 1).otherwise(0),
        F.lower(before).rlike(rf"(?:{'|'.join(SECRET_WORDS)})[^a-z]*$").cast("int"),
    ]


def estimate_truth(votes: dict[tuple[int, ...], int], rounds: int = 60) -> dict[tuple[int, ...], float]:
    """Probability that candidates with each pattern of votes are secrets, by expectation-maximisation.

    Labellers are taken as independent given the truth. ``votes`` has how many candidates got each pattern.
    The estimate starts from the majority of votes.
    """
    truth = {v: 1 / (1 + math.exp(-sum(x - 1 for x in v))) for v in votes}
    for _ in range(rounds):
        weight = {(v, y): n * (truth[v] if y else 1 - truth[v]) for v, n in votes.items() for y in (0, 1)}
        total = [sum(w for (_, y), w in weight.items() if y == side) for side in (0, 1)]
        reliability: dict[tuple[int, int, int], float] = defaultdict(float)
        for (v, y), w in weight.items():
            for labeller, x in enumerate(v):
                reliability[labeller, y, x] += w
        for v in votes:
            odds = [math.log(total[y] + 1) + sum(
                math.log((reliability[k, y, x] + 0.1) / (total[y] + 0.3)) for k, x in enumerate(v)) for y in (0, 1)]
            truth[v] = 1 / (1 + math.exp(max(-50.0, min(50.0, odds[0] - odds[1]))))
    return truth


def train_classifier(examples: list[tuple[tuple[int, ...], float, int]]) -> tuple[float, list[dict[int, float]]]:
    """Bias and weight of each feature's values, from (features, probability of a secret, count)."""
    total = [sum(n * (p if y else 1 - p) for _, p, n in examples) for y in (0, 1)]
    weights: list[dict[int, float]] = []
    for k in range(len(examples[0][0]) if examples else 0):
        seen: dict[int, list[float]] = defaultdict(lambda: [0.5, 0.5])
        for features, p, n in examples:
            seen[features[k]][0] += n * (1 - p)
            seen[features[k]][1] += n * p
        weights.append({v: math.log(s[1] / (total[1] + 1)) - math.log(s[0] / (total[0] + 1)) for v, s in seen.items()})
    return math.log((total[1] + 1) / (total[0] + 1)), weights


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat(F.lit(kind + ":"), s["start"], F.lit(":"), s["end"]))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every row of ``docs``.

    Returns ``key``; the number of e-mail addresses, IP addresses, card and phone numbers
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``) and of secrets (``n_secret``); ``base_sha256``, the SHA-256 of the list of
    the first four; and ``spans``, that list with the secrets after it. A span is ``kind:start:end`` in code points.
    A secret that overlaps another span is left out. A null text counts as empty, with no spans;
    repeated rows are returned as they are; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    may_hold = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

    def valid(kind: str) -> Column:
        spans = F.transform(F.filter(matches(F.col("text"), patterns[kind]), lambda s: VALID[kind](s["match"])),
                            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        return F.when(may_hold[kind], spans).otherwise(F.array()) if kind in may_hold else spans

    candidates = F.transform(matches(F.col("text"), CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.array(*_votes(s["match"], s["before"])).alias("votes"),
        F.array(*_features(s["match"], s["before"])).alias("features")))
    found = store(rows.select("key", *[valid(k).alias(k) for k in KINDS], candidates.alias("candidates")), "spans")

    # Votes and features take few values, so this table is small however long the corpus is.
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count().collect()
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for r in counts:
        votes[tuple(r["votes"])] += r["count"]
    truth = estimate_truth(votes)
    bias, weights = train_classifier([(tuple(r["features"]), truth[tuple(r["votes"])], r["count"]) for r in counts])

    def is_secret(candidate: Column) -> Column:
        margin = F.lit(bias)
        for k, values in enumerate(weights):
            table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
            margin = margin + F.coalesce(F.element_at(table, candidate["features"][k]), F.lit(0.0))
        return margin > 0

    base = F.concat(*[F.col(k) for k in KINDS])
    secrets = apart_from(F.filter("candidates", is_secret), base)
    listed = F.concat(*[_named(k, F.col(k)) for k in KINDS])
    return found.withColumn("secrets", secrets).select(
        F.col("key").alias(key), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.size("secrets").cast("long").alias("n_secret"), F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(listed, _named("secret", F.col("secrets"))), ",").alias("spans"))
