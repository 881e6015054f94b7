"""Secret detection and redaction by correlating credential components, using only built-in Spark expressions.

A credential consists of an identifier, a secret and often an endpoint. Strong rules are reported wherever
they match. Weak rules, such as a short password or a user name, would produce too many false positives, so
an interval join keeps their matches only if a complementary component is nearby in the same paragraph.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from textsignal.functions.lambdas import evaluate_once
from textsignal.llm.texts import null_to_empty, text_key
from textsignal.operators.frames import (
    left_join_lookup,
    unique_column_name,
    materialize_narrow,
)

# Maximum distance in code points between two components of the same credential.
MAX_GAP = 200
PLACEHOLDER = "[REDACTED]"

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports capture group ``group`` of each leftmost non-overlapping match as a span.

    The group must end where the match ends.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    # Prefilter: a text that contains none of these substrings cannot match, so the regex is skipped.
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
        _ASSIGNMENT_OPERATORS,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", needs=("AKIA",)),
    Rule("hex", SECRET, r"[0-9a-f]{16,}"),
)
WEAK_RULES = (
    Rule(
        "password",
        SECRET,
        rf"""(?i:pass(?:word|wd|phrase)|pwd|secret|token|key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        1,
        4,
        _ASSIGNMENT_OPERATORS,
    ),
    Rule("url_password", SECRET, r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, needs=("://",)),
    Rule(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
    ),
    Rule(
        "user",
        IDENTIFIER,
        rf"(?i:user(?:name)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        1,
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    Rule("url_user", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", 1, needs=("://",)),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?)(?!://)",
        1,
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "url_host", ENDPOINT, r"://(?:[^\s/@]++@)?([\w.-]+(?::\d+)?)", 1, needs=("://",)
    ),
)
_BLANK_LINE = Rule("blank_line", SCOPE_END, r"\n[\x20\t\r]*+\n")
# A rule's index in this tuple is its rank, which breaks ties between spans with the same start.
RULES = (*STRONG_RULES, *WEAK_RULES, _BLANK_LINE)

_EMPTY_SPANS_SQL = (
    "cast(array() AS array<struct<kind: string, start: bigint, end: bigint>>)"
)


def scan_secrets(
    docs: DataFrame,
    max_gap: int = MAX_GAP,
    spans_column: str = "spans",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``spans_column``, an array of ``(kind, start, end)`` findings sorted by start and then rule rank.

    Offsets are in code points. A weak secret requires an identifier or endpoint within ``max_gap`` code
    points, and a weak identifier or endpoint requires a secret. A weak span is dropped if it is contained
    in a span of a higher-priority rule with the same role.

    By default a span covers only the value. With ``whole_matches``, a strong span covers the full regex
    match, such as ``password=`` plus the value. Weak spans are unaffected.

    Texts are scanned in full, and null or empty texts have no spans. Duplicate texts are correlated only
    once, and spans are joined back by text hash rather than by id. Empty input returns an empty
    DataFrame, and an existing column named ``spans_column`` is overwritten.
    """
    candidates = materialize_narrow(_extract_candidates(docs), "credential-parts")
    strong_matches = candidates.filter(col("rank") < len(STRONG_RULES))
    if whole_matches:
        strong_matches = strong_matches.withColumn("start", col("start") - col("lead"))
    findings = strong_matches.unionByName(
        _filter_linked_candidates(candidates, max_gap)
    )
    kinds = lit([rule.kind for rule in RULES])
    sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
    labeled_spans = transform(
        sorted_spans,
        lambda span: struct(
            kinds[span["rank"]].alias("kind"), span["start"], span["end"]
        ),
    )
    spans_by_text = materialize_narrow(
        findings.groupBy("text_key").agg(labeled_spans.alias(spans_column)), "secrets"
    )
    return left_join_lookup(docs, text_key(col("text")), spans_by_text).withColumn(
        spans_column, coalesce(spans_column, expr(_EMPTY_SPANS_SQL))
    )


def redact_secrets(
    docs: DataFrame,
    max_gap: int = MAX_GAP,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans found by ``scan_secrets`` in ``text``. Rows without findings are returned unchanged.

    If ``length_column`` is given, it is updated to the length in code points of each redacted text.
    """
    spans_column = unique_column_name("spans", docs)
    redacted = scan_secrets(docs, max_gap, spans_column).withColumn(
        "text", redact_spans(col("text"), col(spans_column), placeholder)
    )
    if length_column:
        length = when(size(spans_column) > 0, F.length("text")).otherwise(
            col(length_column)
        )
        redacted = redacted.withColumn(length_column, length)
    return redacted.drop(spans_column)


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping or adjacent spans with one placeholder. Spans must be sorted by start."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_placeholder(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            is_run_start = (index == 0) | (span["start"] > previous_end)
            return when(
                is_run_start,
                concat(slice_text(previous_end, span["start"]), lit(placeholder)),
            )

        return concat(
            array_join(transform(spans, render_gap_and_placeholder), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    # Each substring call on UTF-8 scans from the start of the string, so split the text into characters once.
    redacted = evaluate_once(
        split(text, ""),
        lambda chars: evaluate_once(
            _running_max(spans["end"]), lambda ends: build_redacted_text(chars, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _running_max(values: Column) -> Column:
    """Return the running maximum of an array, using a prefix scan that doubles its stride at each step."""
    steps = sequence(lit(0), floor(log2(size(values))))
    strides = transform(steps, lambda step: F.pow(2, step).cast("int"))

    def apply_scan_step(maxima: Column, stride: Column) -> Column:
        return transform(
            maxima, lambda value, index: greatest(value, get(maxima, index - stride))
        )

    return aggregate(strides, values, apply_scan_step)


def _find_matches(text: Column, rules: Sequence[Rule]) -> Column:
    """Return an array of ``(rank, no, stride, length, lead)`` structs, one per match of the given rules.

    ``no`` is the match index within its rule, and ``stride`` is the distance from the end of the previous
    match to the end of this one. ``length`` is the span length, and ``lead`` is the length of the prefix
    that a strong rule matched before its span.
    """

    def match_rule(rule: Rule) -> Column:
        def measure_matches(values: Column) -> Column:
            strides = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)

            def build_entries(full_matches: Column) -> Column:
                return transform(
                    strides,
                    lambda stride, index: build_entry(
                        index, stride, values[index], full_matches[index]
                    ),
                )

            has_prefix = rule in STRONG_RULES and rule.group > 0
            entries = (
                evaluate_once(
                    regexp_extract_all(text, lit(rule.pattern), 0), build_entries
                )
                if has_prefix
                else build_entries(values)
            )
            return when(size(values) > 0, entries)

        def build_entry(
            index: Column, stride: Column, value: Column, full_match: Column
        ) -> Column:
            fields = {
                "rank": lit(RULES.index(rule)),
                "no": index,
                "stride": F.length(stride),
                "length": F.length(value),
            }
            fields["lead"] = F.length(full_match) - F.length(value)
            return struct(*(field.alias(name) for name, field in fields.items()))

        passes_prefilter = greatest(
            lit(not rule.needs),
            lit(False),
            *(text.contains(substring) for substring in rule.needs),
        )
        matches = evaluate_once(
            regexp_extract_all(text, lit(rule.pattern), rule.group), measure_matches
        )
        return coalesce(when(passes_prefilter, matches), array())

    return concat(*map(match_rule, rules))


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return ``(text_key, scope, rank, start, end, lead)`` for each candidate span in each distinct text."""
    text = null_to_empty(col("text"))
    # Every finding requires a strong match or a secret, so skip the other rules when there is neither.
    primary_rules = [
        rule for rule in RULES if rule in STRONG_RULES or rule.role == SECRET
    ]
    secondary_matches = _find_matches(
        text, [rule for rule in RULES if rule not in primary_rules]
    )
    matches = evaluate_once(
        _find_matches(text, primary_rules),
        lambda primary_matches: when(
            size(primary_matches) > 0, concat(primary_matches, secondary_matches)
        ),
    )
    distinct_matches = (
        docs.select("text", text_key(text).alias("text_key"))
        .select("text_key", inline(matches))
        .distinct()
    )

    end = F.sum("stride").over(Window.partitionBy("text_key", "rank").orderBy("no"))
    spans = distinct_matches.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    valid_spans = spans.filter(
        col("length") >= lit([rule.min_length for rule in RULES])[col("rank")]
    )
    is_scope_end = _rule_role(col("rank")) == SCOPE_END
    scope = count_if(is_scope_end).over(Window.partitionBy("text_key").orderBy("start"))
    return valid_spans.select(
        "text_key", scope.alias("scope"), "rank", "start", "end", "lead"
    ).filter(~is_scope_end)


def _rule_role(rank: Column) -> Column:
    return lit([rule.role for rule in RULES])[rank]


def _filter_linked_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Keep the weak candidates that have a complementary component within ``max_gap``.

    The range join is binned by text offset, with bins of ``max_gap + 1`` code points, so its cost is
    linear in the number of candidates.
    """

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            floor(offset / (max_gap + 1))
            for offset in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin)).alias("stretch")

    weak_candidates = candidates.filter(col("rank") >= len(STRONG_RULES)).select(
        "*", explode_bins(max_gap)
    )
    other_candidates = candidates.select(
        "text_key",
        "scope",
        struct("rank", "start", "end").alias("other"),
        explode_bins(0),
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    nearby_pairs = weak_candidates.join(
        other_candidates, ["text_key", "scope", "stretch"]
    ).filter(gap <= max_gap)

    role = _rule_role(col("rank"))
    other_role = _rule_role(col("other.rank"))
    is_complementary = (gap >= 0) & ((role == SECRET) != (other_role == SECRET))
    is_contained = (role == other_role) & expr(
        "other.rank < rank AND other.start <= start AND other.end >= end"
    )
    flagged = nearby_pairs.groupBy(*candidates.columns).agg(
        (bool_or(is_complementary) & ~bool_or(is_contained)).alias("linked")
    )
    return flagged.filter("linked").drop("linked")
