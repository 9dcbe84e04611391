"""URL filtering with allowlists and blocklists of any size.

Each rule is a regular expression plus the *tokens* (runs of ASCII letters and digits) that any matching
URL must contain. A rule is indexed by whichever of its tokens is rarest among the URLs. An equi-join on
token finds the candidate rules for each URL, so only those few regular expressions are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    translate,
    when,
    xxhash64,
)

from tillguard.functions.expressions import aliased_columns
from tillguard.sources.scratch import ScratchSpace, broadcast_if_small, stage

ALLOW, BLOCK = "allow", "block"

# Captures the host (after the first "://" up to "/", "?" or "#") and the path (from there up to "?" or "#").
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Matches up to the start of the host or of one of its parent domains.
_DOMAIN_START_PATTERN = r"\A(?>(?s:.*?)://)(?:[^/?#]*\.)?"
_BOUNDARY_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"

# Added to every URL's tokens as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``host``, ``path`` and ``verdict`` into rules, each named by its host and path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Only the path is
    case-sensitive, and a null path matches all paths. Rules without a host or verdict are ignored.
    """
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    path_lookahead = concat(lit("(?=[^?#]{"), length(path), lit("})"))
    regex = concat(
        lit(f"{_DOMAIN_START_PATTERN}(?i:"),
        _escape_regex(host),
        lit(")(?![^/?#])"),
        path_lookahead,
        _escape_regex(path),
    )
    tokens = _extract_literal_tokens(concat(lit("^"), host, lit("^"), path))
    return _compile_rules(
        rules.filter(host != ""), concat(host, path), regex, tokens, is_site=True
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``pattern`` and ``verdict`` into rules. A pattern matches anywhere in a URL, ignoring ASCII case.

    ``*`` matches any text, and ``^`` one character other than an ASCII letter or digit, or either end of the URL. A leading
    ``||`` anchors to the start of the host or of a parent domain. Rules without a pattern or verdict are ignored.
    """
    pattern = col("pattern")
    body = _escape_regex(regexp_replace(pattern, r"\A\|\|", ""))
    body = replace(
        replace(body, lit(r"\*"), lit(".*")), lit(r"\^"), lit(_BOUNDARY_PATTERN)
    )
    regex = concat(
        lit("(?is)"),
        when(pattern.startswith("||"), _DOMAIN_START_PATTERN).otherwise(""),
        body,
    )
    return _compile_rules(
        rules.filter(pattern != ""),
        pattern,
        regex,
        _extract_literal_tokens(pattern),
        is_site=False,
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` or ``pattern``, and ``verdict``.

    ``rules`` is the output of ``compile_site_rules`` or ``compile_pattern_rules``, or their union. The longest
    matching site rule takes precedence, then the longest matching pattern, then the default. Ties go to block
    over allow, and then to the name that sorts last.

    ASCII letters in the host are lowercased. A URL that is null or has no ``://`` has an empty host and path, and only
    patterns can match it. URLs are never truncated. Duplicate rows and null ids each produce a
    result, and an empty input returns no rows.
    """
    urls = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    distinct_tokens = array_distinct(
        regexp_extract_all(_lower_ascii(col("url")), lit("[a-z0-9]+"), 0)
    )
    url_tokens = urls.withColumn(
        "token", explode(array_append(distinct_tokens, _WILDCARD_TOKEN))
    )
    join_key = xxhash64("page_id", "url").alias("key")
    with ScratchSpace() as scratch:
        candidates = url_tokens.join(
            broadcast_if_small(build_rule_index(rules, url_tokens, scratch)), "token"
        )
        matches = candidates.filter(regexp_like("url", col("regex")))
        best_match_agg = aliased_columns(
            won="max(struct(is_site, length(name) AS size, verdict, name))"
        )
        best_matches = stage(matches.groupBy(join_key).agg(*best_match_agg))
    return (
        urls.select("*", join_key)
        .join(broadcast_if_small(best_matches), "key", "left")
        .select(
            "page_id",
            _lower_ascii(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)).alias(
                "host"
            ),
            regexp_extract("url", _HOST_AND_PATH_PATTERN, 2).alias("path"),
            *aliased_columns(rule="if(won.is_site, won.name, NULL)"),
            coalesce("won.verdict", lit(default)).alias("verdict"),
            *aliased_columns(pattern="if(won.is_site, NULL, won.name)"),
        )
    )


def build_rule_index(
    rules: DataFrame, url_tokens: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Index each rule by its rarest ``token``, the one that appears in the fewest URLs."""
    rule_tokens = scratch.stage(
        rules.withColumn("token", explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": _WILDCARD_TOKEN})
    )
    distinct_tokens = scratch.stage(rule_tokens.select("token").distinct())
    url_counts = scratch.stage(
        url_tokens.join(broadcast_if_small(distinct_tokens), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token_agg = aliased_columns(
        token="min_by(token, struct(coalesce(count, 0), -length(token), token))"
    )
    tokens_with_counts = rule_tokens.join(url_counts, "token", "left")
    return scratch.stage(
        tokens_with_counts.groupBy("name", "is_site", "verdict", "regex").agg(
            *rarest_token_agg
        )
    )


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, tokens: Column, is_site: bool
) -> DataFrame:
    return rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        name.alias("name"),
        lit(is_site).alias("is_site"),
        "verdict",
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract tokens delimited on both sides. One next to a ``*`` or an unanchored end may be part of a longer token."""
    return regexp_extract_all(
        _lower_ascii(pattern), lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
