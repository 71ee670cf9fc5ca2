"""Allow or block web pages by host and path rules. Scales to very large rule lists without a shuffle."""

from dataclasses import dataclass
from itertools import compress
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    when,
)

from roadpulse.llm.columns import lower_ascii, sanitize_text
from roadpulse.llm.digest_array import DigestArray

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
# Each digest array entry is a rule prefixed with its verdict; both verdicts have this length.
_VERDICT_LENGTH = 5


@dataclass(frozen=True)
class UrlRules:
    """URL rules in a digest array. Lookups only try hosts with ``label_counts`` labels and paths of ``path_lengths``."""

    entries: DigestArray
    label_counts: list[int]
    path_lengths: list[int]

    @classmethod
    def build(cls, rules: DataFrame) -> Self:
        """Build an index from rows of ``host``, ``path`` and ``verdict``.

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null or empty path
        matches all paths; any other must start with a slash. Rules without a host or a verdict are dropped.
        """
        host = lower_ascii(col("host"))
        path = coalesce("path", lit(""))
        verdict = col("verdict")
        complete_rules = rules.where((host != "") & verdict.isNotNull())
        is_valid = (
            verdict.isin(ALLOW, BLOCK)
            & ~host.contains("/")
            & ((path == "") | path.startswith("/"))
        )
        label_counts, path_lengths, n_invalid = complete_rules.agg(
            collect_set(size(split(host, r"\."))),
            collect_set(F.length(path)),
            count_if(~is_valid),
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} rules are not a host, a path from the root, and {ALLOW} or {BLOCK}"
            )
        return cls(
            DigestArray.build(complete_rules.select(concat(verdict, host, path))),
            label_counts,
            path_lengths,
        )

    @classmethod
    def blocking(cls, hosts: DataFrame) -> Self:
        """Build rules that block all paths on the hosts in a single-column DataFrame."""
        return cls.build(
            hosts.toDF("host").withColumns({"path": lit(""), "verdict": lit(BLOCK)})
        )

    def best_fit(self, host: Column, path: Column) -> tuple[Column, Column]:
        """Return the longest matching rule and its verdict, or nulls if no rule matches.

        Ties go to a block rule first, then to the rule that sorts last.
        """

        @arrow_udf("string")
        def find_best_matches(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            locations = enumerate(zip(hosts.to_pylist(), paths.to_pylist()))
            candidates = [
                (row, entry)
                for row, location in locations
                for entry in self._possible_entries(*location)
            ]
            best_by_row = dict(
                compress(
                    candidates,
                    self.entries.contains([entry for _, entry in candidates]),
                )
            )
            return pa.array(map(best_by_row.get, range(len(hosts))), pa.string())

        entry = find_best_matches(host, path)
        return substr(entry, lit(_VERDICT_LENGTH + 1)), left(
            entry, lit(_VERDICT_LENGTH)
        )

    def _possible_entries(self, host: str, path: str) -> list[str]:
        """Return all candidate entries for a host and path, in ascending order of precedence."""
        labels = host.split(".")
        domains = (".".join(labels[-count:]) for count in self.label_counts)
        rules = {
            domain + path[:length] for domain in domains for length in self.path_lengths
        }
        entries = (verdict + rule for rule in rules for verdict in (ALLOW, BLOCK))
        return sorted(entries, key=lambda entry: (len(entry), entry))


def read_hosts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``host`` names from text files: one per line, or any number after an address (hosts file format).

    A ``#`` starts a comment.
    """
    fields = regexp_extract_all(substring_index("value", "#", 1), lit(r"\S+"), 0)
    names = when(size(fields) > 1, F.slice(fields, 2, size(fields))).otherwise(fields)
    return (
        spark.read.text(path)
        .select(explode(names).alias("host"))
        .select(_normalize_host(col("host")).alias("host"))
    )


def with_url_verdict(
    pages: DataFrame, rules: UrlRules, blocklist: UrlRules | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed_as``, derived from the ``url`` column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows,
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the blocklist applies;
    ``listed_as`` is the matching blocklist entry, if any. The user name, port and trailing dot are stripped from the
    host for the blocklist lookup, so they cannot be used to bypass it. URLs that match neither list are allowed.

    Duplicate rows get the same verdict, and existing columns with these names are overwritten.
    URLs are never truncated. Empty input returns no rows.
    """
    host, path = (regexp_extract(sanitize_text("url"), _URL, group) for group in (1, 2))
    parsed_pages = pages.withColumns({"host": lower_ascii(host), "path": path})
    host, path = col("host"), col("path")
    rule, rule_verdict = rules.best_fit(host, path)
    listed_as, blocklist_verdict = (
        blocklist.best_fit(_normalize_host(host), path)
        if blocklist
        else [lit(None).cast("string")] * 2
    )
    verdict = coalesce(rule_verdict, blocklist_verdict, lit(ALLOW))
    return parsed_pages.withColumns(
        {"rule": rule, "verdict": verdict, "listed_as": listed_as}
    )


def _normalize_host(host: Column) -> Column:
    return rtrim(
        regexp_replace(substring_index(host, "@", -1), r":[0-9]*\z", ""), lit(".")
    )
