"""URL filtering by site rules first, then by weighted blocklist terms matched with Aho-Corasick."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, regexp_extract
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lauter.llm.columns import ascii_lower, null_to_empty, expand_struct

# Terms for which a single match flags an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are harmless alone, with the weight they add to a URL's score.
SOFT_TERMS = {
    **dict.fromkeys(
        [
            "adult",
            "bets",
            "betting",
            "escort",
            "jackpot",
            "nude",
            "payday",
            "pills",
            "sex",
            "spam",
        ],
        0.7,
    ),
    **dict.fromkeys(
        [
            "ads",
            "bet",
            "cheap",
            "crack",
            "dating",
            "loans",
            "poker",
            "replica",
            "slots",
            "track",
        ],
        0.5,
    ),
    **dict.fromkeys(
        ["bonus", "buy", "cash", "click", "free", "girls", "hot", "prize", "win", "x"],
        0.35,
    ),
}

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICT_SCHEMA = "rule string, strict_hits int, soft_hits int, soft_score double, terms array<string>, verdict string"


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs as allowed or blocked. The longest matching rule applies, and block rules win ties.

    If no rule matches, a URL is blocked for one ``strict`` term, or for at least ``min_soft_hits`` distinct ``soft``
    terms whose total weight reaches ``min_soft_score``. Terms are matched against the whole percent-decoded, lowercased
    URL, and count only if not adjacent to a letter: ``sex`` matches ``/sex-1`` but not ``essex``.
    """

    rules: Sequence[SiteRule] = ()
    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_soft_score: float = 1.0

    def __call__(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits``, ``soft_score``, ``terms`` and ``verdict``.

        The host follows the first ``://`` and is ASCII-lowercased. If the URL is null, empty or has no ``://``, host
        and path are empty and no rule matches. Rows are evaluated independently, without truncation or a shuffle, so
        duplicate rows get the same result and empty input gives empty output. Other columns pass through.
        """
        matcher = _UrlMatcher(self)
        result_type = to_arrow_type(StructType.fromDDL(_VERDICT_SCHEMA))

        @arrow_udf(_VERDICT_SCHEMA)
        def classify_udf(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.array(
                map(matcher, urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()),
                result_type,
            )

        url = make_valid_utf8(null_to_empty(url_column))
        host = ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))
        path = regexp_extract(url, _URL_PARTS_PATTERN, 2)
        return expand_struct(
            pages,
            classify_udf(url, host, path)
            .withField("host", host)
            .withField("path", path),
        )


class _UrlMatcher:
    """Matches URLs against a filter's rules, indexed by host, and its terms, compiled into one automaton."""

    def __init__(self, settings: UrlFilter) -> None:
        self.min_soft_hits = settings.min_soft_hits
        self.min_soft_score = settings.min_soft_score
        self.strict = {term.lower() for term in settings.strict}
        self.soft = {term.lower(): weight for term, weight in settings.soft.items()}
        self.automaton = ahocorasick.Automaton()
        for term in self.strict | self.soft.keys():
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()
        self.rules: dict[str, list[SiteRule]] = defaultdict(list)
        for rule in settings.rules:
            self.rules[rule.host].append(rule)
        self.most_labels = max((host.count(".") + 1 for host in self.rules), default=0)

    def __call__(self, url: str, host: str, path: str) -> tuple:
        rule = self._rule(host, path)
        terms = self._terms(url)
        strict_hits = sum(term in self.strict for term in terms)
        weights = [self.soft[term] for term in terms if term not in self.strict]
        flagged = (
            strict_hits
            or len(weights) >= self.min_soft_hits
            and sum(weights) >= self.min_soft_score
        )
        allowed = rule.allow if rule else not flagged
        return (
            rule and str(rule),
            strict_hits,
            len(weights),
            sum(weights),
            terms,
            "allow" if allowed else "block",
        )

    def _rule(self, host: str, path: str) -> SiteRule | None:
        labels = host.rsplit(".", self.most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in self.rules.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches, key=lambda rule: (len(str(rule)), not rule.allow), default=None
        )

    def _terms(self, url: str) -> list[str]:
        padded = f" {unquote(url).lower()} "
        matches = self.automaton.iter(padded) if len(self.automaton) else ()
        return sorted(
            {
                term
                for end, term in matches
                if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
            }
        )
