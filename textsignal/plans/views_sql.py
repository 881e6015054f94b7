"""Shared DuckDB expressions and CTEs used to build the other SQL queries."""

SPACE = r"[\t-\r ]"
NON_SPACE = r"[^\t-\r ]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’"
_NON_WORD = r"[^\p{L}\p{Nd}_]"


def replace_all(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of a regex pattern."""
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def words(text: str) -> str:
    """Tokenize text into words the same way the models do."""
    return f"CASE WHEN {text} SIMILAR TO ' +' THEN [] ELSE string_split(rtrim({text}, ' '), ' ') END"


def trigrams(text: str) -> str:
    """Split text into character trigrams."""
    return f"[{text}[i:i + 2] FOR i IN generate_series(1, greatest(len({text}) - 2, sign(len({text}))))]"


def filter_word_like(tokens: str) -> str:
    """Keep only the word-like tokens."""
    return f"[token FOR token IN {tokens} IF token SIMILAR TO '[A-Za-z][A-Za-z0-9_.]*']"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_json_object(line: str) -> str:
    """Check whether a line is a single strict JSON object. DuckDB's own check allows trailing commas and NaN."""
    strings_blanked = replace_all(line, r'"(?:[^"\\]|\\.)*"', '""')
    return rf"""(json_valid({line}) AND regexp_matches({line}, '^\s*\{{')
        AND NOT regexp_matches({strings_blanked}, '(?i),\s*[\]}}]|nan|inf'))"""


def with_term_hash(terms_query: str) -> str:
    """Add ``term_hash``, the signed 32-bit Murmur3 hash of ``term``, to the rows of a query."""

    def mul32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::BIGINT"

    def rotl32(value: str, bits: int) -> str:
        return f"(({value} << {bits}) % 4294967296 | ({value} >> {32 - bits}))"

    def byte_at(offset: str) -> str:
        return f"('0x' || substr(hex(encode(term)), 2 * ({offset}) + 1, 2))::BIGINT"

    full_block = " + ".join(
        f"{byte_at(f'i + {offset}')} * {256**offset}" for offset in range(4)
    )
    mixed_block = mul32(rotl32(mul32("block", 0xCC9E2D51), 15), 0x1B873593)
    return f"""(
    WITH terms AS MATERIALIZED ({terms_query}),
    blocks AS (
        SELECT term, strlen(term) AS size,
            [{full_block} FOR i IN range(0, strlen(term) - 3, 4)]
            || [(xor({byte_at("i")}, 128) + 4294967168) % 4294967296
                FOR i IN range(strlen(term) // 4 * 4, strlen(term))] AS blocks
        FROM (SELECT DISTINCT term FROM terms)),
    folded AS (
        SELECT term, xor(size, list_reduce([42::BIGINT] || [{mixed_block} FOR block IN blocks],
            lambda h, k: ({rotl32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296)) AS a
        FROM blocks),
    finished AS (
        SELECT term, {mul32("xor(a, a >> 16)", 0x85EBCA6B)} AS b,
            {mul32("xor(b, b >> 13)", 0xC2B2AE35)} AS c, xor(c, c >> 16) AS d
        FROM folded)
    SELECT terms.*, xor(d, 2147483648) - 2147483648 AS term_hash FROM terms JOIN finished USING (term))"""


def hash_bucket(width: int | str) -> str:
    """Map ``term_hash`` to a non-negative bucket index."""
    return f"((term_hash % {width} + {width}) % {width})::INT"


def term_counts(table: str, terms: str, width: int) -> str:
    """Compute the term frequency ``tf`` per ``row_no`` and ``bucket_no``."""
    hashed_terms = with_term_hash(
        f"SELECT row_no, unnest({terms}) AS term FROM {table}"
    )
    return f"(SELECT row_no, {hash_bucket(width)} AS bucket_no, count(*) AS tf FROM {hashed_terms} GROUP BY ALL)"


def nearest(table: str, terms: str, model_name: str) -> str:
    """Add the ``cluster_no`` and ``sq_distance`` of the nearest stored centroid to each row."""
    return f"""(
    WITH centres AS (SELECT * FROM cluster_centres WHERE model_name = '{model_name}'),
    lengths AS (
        SELECT cluster_no::INT AS cluster_no, coalesce(sum(coordinate ** 2), 0) AS sq_length
        FROM range(3) numbers(cluster_no) LEFT JOIN centres USING (cluster_no) GROUP BY ALL),
    occupied AS (
        SELECT row_no, cluster_no, sum(tf * (tf - 2 * coalesce(coordinate, 0))) AS change
        FROM {term_counts(table, terms, 2000)} CROSS JOIN lengths
        LEFT JOIN centres USING (cluster_no, bucket_no) GROUP BY ALL)
    SELECT {table}.*, cluster_no, sq_length + coalesce(change, 0) AS sq_distance
    FROM {table} CROSS JOIN lengths LEFT JOIN occupied USING (row_no, cluster_no)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY sq_distance, cluster_no) = 1)"""


def scored(table: str, text: str, model_name: str) -> str:
    """Add a stored classifier's ``scores``, ``prediction`` and ``probability`` to each row."""
    class_scores = ", ".join(
        f"coalesce(sum(tf * weight) FILTER (class_no = {class_no}), 0)"
        for class_no in range(3)
    )
    return f"""(
    WITH sums AS (
        SELECT row_no, [{class_scores}] AS sums
        FROM {term_counts(table, words(text), 10000)} JOIN class_weights USING (bucket_no)
        WHERE model_name = '{model_name}' GROUP BY ALL),
    filled AS (SELECT {table}.*, coalesce(sums, [0, 0, 0]) AS scores FROM {table} LEFT JOIN sums USING (row_no))
    SELECT *, (list_position(scores, list_max(scores)) - 1)::INT AS prediction,
        1 / list_sum([exp(score - list_max(scores)) FOR score IN scores]) AS probability
    FROM filled)"""


def _lowercase(text: str) -> str:
    """Lowercase text with full Unicode case mapping; DuckDB's simple mapping differs for final sigma and dotted I."""
    final_sigma_pattern = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$))"
    with_final_sigmas = replace_all(text, final_sigma_pattern, r"\1ς\2")
    return f"lower(replace({with_final_sigmas}, 'İ', 'i' || chr(775)))"


def _remove_retweet_markers(text: str) -> str:
    """Remove ``rt`` markers. Without lookaround the match consumes delimiters, so adjacent markers need two passes."""
    for _ in range(2):
        text = replace_all(text, f"(^|{_NON_WORD})rt({_NON_WORD}|$)", r"\1\2")
    return text


MENTION_PATTERN = f"@{NON_SPACE}+"
LINK = rf"(?:www\.|https?://){NON_SPACE}+"
HASHTAG_PATTERN = f"#({NON_SPACE}+)"

CLEANING_STEPS = (
    _lowercase,
    lambda text: replace_all(text, MENTION_PATTERN, "USER_MENTION"),
    lambda text: replace_all(text, LINK, "LINK"),
    lambda text: replace_all(text, HASHTAG_PATTERN, r"''\1''"),
    _remove_retweet_markers,
    lambda text: replace_all(text, r"\.\.+", " "),
    lambda text: replace_all(
        replace_all(text, r"^[\x00- ]+|[\x00- ]+$", ""), f"{SPACE}+", " "
    ),
    lambda text: replace_all(text, "[^A-Za-z0-9_ .$]", ""),
    lambda text: "coalesce(array_to_string({}, ' '), '')".format(
        filter_word_like(f"string_split({text}, ' ')")
    ),
)


def apply_cleaning_steps(text: str, n_steps: int = len(CLEANING_STEPS)) -> str:
    """Apply the first ``n_steps`` cleaning steps (all by default) to non-null text."""
    for step in CLEANING_STEPS[:n_steps]:
        text = step(text)
    return text


CLEANED_CTE = f"""cleaned AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, {apply_cleaning_steps("tweets")} AS text
    FROM raw_tweets WHERE tweets IS NOT NULL)"""

CORPUS_CTE = """corpus AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM labeled_tweets WHERE tweets IS NOT NULL)"""

ASSIGNED_CTE = f"{CLEANED_CTE}, assigned AS MATERIALIZED {nearest('cleaned', trigrams('text'), 'trigram')}"

PREDICTED_CTE = (
    f"{CLEANED_CTE}, predicted AS MATERIALIZED {scored('cleaned', 'text', 'label_a')}"
)

PREDICTION_COUNTS = ", ".join(
    f"count(*) FILTER (prediction = {class_no}) AS pred_{class_no}"
    for class_no in range(3)
)
