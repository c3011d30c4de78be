"""Judge URLs by pattern rules, running only the few patterns that can match.

Every rule is filed under one of its literal tokens: the one that the fewest
URLs have. A URL's own tokens fetch the rules filed under them, and only those
run their regular expression. A list of a hundred thousand rules thus costs a
URL a handful of look-ups.

Patterns are written as in common filter lists and match anywhere in the URL's
address, which is its host (A-Z in lower case) and all that follows:

* ``*`` stands for any characters, ``^`` for one character other than an ASCII
  letter or digit, or for either end of the address;
* ``|`` at the start or end ties the pattern to that end of the address;
* ``||`` at the start ties it to the start of the host or of a parent domain.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightstats.llm.stored import stored

TOKEN = "[A-Za-z0-9]+"
WHOLE_TOKEN = re.compile(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])")
HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
REST = r"(?s)^.*?://[^/?#]*(.*)$"
#: Ordered so that the greatest of the fitting rules is the one that decides.
DECISION = "struct<rank int, length int, blocks boolean, pattern string>"
ARROW_DECISION = pa.struct([("rank", pa.int32()), ("length", pa.int32()), ("blocks", pa.bool_()), ("pattern", pa.string())])


class Rule(NamedTuple):
    """A pattern, whether it blocks or allows, and its rank: rules of a higher rank overrule all others."""

    pattern: str
    blocks: bool = True
    rank: int = 0


def _body(pattern: str) -> tuple[str, str, str]:
    """The pattern between its ties, and these as regular expressions."""
    start = end = ""
    if pattern.startswith("||"):
        start, pattern = r"\A(?:[^/?#]*\.)?", pattern[2:]
    elif pattern.startswith("|"):
        start, pattern = r"\A", pattern[1:]
    if pattern.endswith("|"):
        end, pattern = r"\Z", pattern[:-1]
    return start, pattern, end


def expression(pattern: str) -> re.Pattern:
    """The regular expression that finds the pattern in an address."""
    start, body, end = _body(pattern)
    special = {"*": ".*?", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    return re.compile(start + "".join(special.get(c) or re.escape(c) for c in body) + end, re.DOTALL)


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every address with the pattern has whole. Runs that may go on beyond the pattern are none."""
    start, body, end = _body(pattern)
    return WHOLE_TOKEN.findall(("" if start else "*") + body + ("" if end else "*"))


def count_tokens(address: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many of the addresses have each of the rules' tokens. The result has no more entries than the rules have tokens."""
    spark = address.sparkSession
    wanted = spark.createDataFrame([(t,) for t in sorted({t for r in rules for t in literal_tokens(r.pattern)})], "token string")
    found = address.select(F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit(TOKEN), F.lit(0)))).alias("token"))
    return {r["token"]: r["count"] for r in found.join(F.broadcast(wanted), "token").groupBy("token").count().collect()}


def rule_index(rules: Sequence[Rule], counts: dict[str, int]) -> dict[str | None, list[Rule]]:
    """The rules by their rarest token; those without any are under None and run on every URL."""
    index = defaultdict(list)
    for rule in rules:
        tokens = literal_tokens(rule.pattern)
        index[min(tokens, key=lambda t: (counts.get(t, 0), -len(t), t)) if tokens else None].append(rule)
    return dict(index)


def _decision(index: dict[str | None, list[Rule]], spark) -> Callable[[Column], Column]:
    shared, compiled = spark.sparkContext.broadcast(index), {}

    def fits(rule: Rule, address: str) -> bool:
        if rule.pattern not in compiled:
            compiled[rule.pattern] = expression(rule.pattern)
        return compiled[rule.pattern].search(address) is not None

    @F.arrow_udf(DECISION)
    def decide(address: pa.Array) -> pa.Array:
        out = []
        for text in address.to_pylist():
            candidates = [r for t in {None, *re.findall(TOKEN, text)} for r in shared.value.get(t, ())]
            fitting = [(r.rank, len(r.pattern), r.blocks, r.pattern) for r in candidates if fits(r, text)]
            out.append(dict(zip(ARROW_DECISION.names, max(fitting))) if fitting else None)
        return pa.array(out, ARROW_DECISION)

    return decide


def judged(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", most_rules: int = 200_000) -> DataFrame:
    """The host and path of every URL, and the rule that decides about it.

    Returns one row per row of ``pages``: the key, ``host`` (A-Z in lower
    case), ``path``, ``pattern`` (NULL if no rule fits), ``rank`` and
    ``blocked``. Of the fitting rules the one with the highest rank decides,
    then the longest pattern, then one that blocks. A URL that is NULL or has
    no ``://`` has an empty host, path and address, which only a pattern without
    literal characters fits.

    Tasks hold ``most_rules`` rules at a time. A longer list is applied part by
    part, and the best decision so far is written to the session's shared folder.
    """
    spark = pages.sparkSession
    part = lambda pattern: F.coalesce(F.regexp_extract(F.col(url), pattern, 1), F.lit(""))
    host = F.translate(part(HOST), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = pages.select(F.col(key).alias("key"), host.alias("host"), part(PATH).alias("path"), F.concat(host, part(REST)).alias("address"))
    found = found.withColumn("best", F.lit(None).cast(DECISION))
    counts = count_tokens(found, rules) if rules else {}
    for first in range(0, len(rules), most_rules):
        if first:
            found = stored(found, "judged-urls")
        decide = _decision(rule_index(rules[first : first + most_rules], counts), spark)
        found = found.withColumn("best", F.greatest("best", decide(F.col("address"))))
    return found.select(F.col("key").alias(key), "host", "path", "best.pattern", "best.rank", F.coalesce("best.blocks", F.lit(False)).alias("blocked"))
