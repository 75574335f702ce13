"""Secret scanning using built-in Spark functions.

Three regexes detect secrets in known formats. Other keys are detected with two character-level
Markov models, one for random strings and one for ordinary identifiers: a long token is reported
if it is far more likely under the random model. Scanning requires no shuffle.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import sanitize_text, with_struct_fields
from gridsheaf.llm.spans import Rule, find_spans, let
from gridsheaf.plans.partitioning import n_cores
from gridsheaf.plans.projections import create_local_df

BASE_KINDS = ("assign", "access", "hex")

# State 0 represents both the start of a token and any character outside this alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-.="
_N_STATES = len(ALPHABET) + 1
_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]++)"""
_WORDS_PER_DOCUMENT = 60
# Common source code vocabulary that a prose corpus may lack.
_PROGRAM_WORDS = (
    "get set add remove create update delete find load save read write open close start stop init "
    "parse format build handle check validate convert request response client server service "
    "manager factory handler controller provider listener adapter context session connection user "
    "account name value type index count size length list array string object element node item "
    "file path directory buffer stream event message error exception result status default config "
    "option property attribute method function class module package test utils source target input "
    "output data table column query schema cache queue thread timeout max min next by with from to "
    "of is has http json xml url api version public private static abstract window document view"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio (random string vs. identifier) in nats."""
        lookup = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda total, transition: total + lookup[transition],
        )


def train_randomness_model(
    samples_df: DataFrame,
    sample_column: str = "sample",
    label_column: str = "is_random",
) -> RandomnessModel:
    """Train the model by counting character transitions for each label.

    Only the two count tables are collected to the driver. Rows with a null sample or label are
    skipped, and duplicates are counted each time. A model trained on no samples flags nothing as
    random.
    """
    label = F.col(label_column).cast("boolean").alias("is_random")
    transitions_df = samples_df.select(
        label, F.explode(_encode_transitions(F.col(sample_column))).alias("step")
    )
    counts = {is_random: [0.5] * _N_STATES**2 for is_random in (True, False)}
    for is_random, transition, count in (
        transitions_df.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] += count
    log_prob_pairs = zip(
        _log_probabilities(counts[True]), _log_probabilities(counts[False])
    )
    return RandomnessModel(
        tuple(
            round(random_logp - identifier_logp, 4)
            for random_logp, identifier_logp in log_prob_pairs
        )
    )


def samples_from_corpus(
    docs: DataFrame, text_column: str = "text", n_documents: int = 300
) -> DataFrame:
    """Generate synthetic ``sample`` and ``is_random`` rows for a corpus without labelled secrets.

    Identifiers follow common naming conventions and combine source code vocabulary with corpus
    words, so that the corpus's languages are not flagged as random. Random strings are hashes
    encoded in typical key alphabets. Null or empty text contributes no words.

    Args:
        n_documents: approximate number of documents to sample by text hash. Each contributes up
            to 60 words.
    """
    texts_df = docs.select(sanitize_text(text_column).alias("text"))
    sampled_df = texts_df.where(
        F.pmod(F.xxhash64("text"), max(texts_df.count(), 1)) < n_documents
    )
    code_vocab_rows = [(f"{i} {_PROGRAM_WORDS}",) for i in range(n_documents // 4)]
    words_expr = (
        r"array_distinct(regexp_extract_all(lower(text), r'(?U)\b[a-z]{2,24}\b', 0))"
    )
    shuffled_expr = f"sort_array(transform({words_expr}, w -> struct(xxhash64(w, salt) AS place, w))).w"
    triples_df = (
        sampled_df.union(
            create_local_df(docs.sparkSession, code_vocab_rows, "text string")
        )
        .selectExpr("text", "explode(array(xxhash64(text))) AS salt")
        .selectExpr(
            f"array_join(slice({shuffled_expr}, 1, {_WORDS_PER_DOCUMENT}), ' ') AS words"
        )
        .selectExpr(r"explode(regexp_extract_all(words, r'\w+ \w+ \w+', 0)) AS words")
        .distinct()
        .repartition(n_cores(docs.sparkSession), "words")
        .selectExpr(
            "words",
            "sha1(words) AS hex",
            "left(base64(unhex(sha2(words, 256))), 42) key",
        )
    )
    identifier_exprs = (
        "replace(words, ' ', '_')",
        "replace(words, ' ', '-') || '-' || (1990 + pmod(hash(words), 40))",
        "'/v' || pmod(hash(words), 10) || '/' || replace(words, ' ', '/')",
        "replace(words, ' ')",
        "replace(initcap(words), ' ')",
        "substring(replace(initcap('x' || words), ' '), 2) || pmod(hash(words), 65)",
        "replace(initcap(words), ' ', IF(hash(words) > 0, '_', '-'))",
        "upper(replace(words, ' ', '_'))",
    )
    key_exprs = (
        "hex",
        "upper(hex)",
        "key",
        "translate(reverse(key), '+/', '-_')",
        "lower(translate(key, '+/', '01'))",
        "upper(translate(key, '+/', '23'))",
    )
    labelled_exprs = [
        f"struct({sample_expr} AS sample, {is_random} AS is_random)"
        for is_random, sample_exprs in ((False, identifier_exprs), (True, key_exprs))
        for sample_expr in sample_exprs
    ]
    return triples_df.selectExpr(f"inline(array({', '.join(labelled_exprs)}))")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_score: float = 10.0,
    min_token_length: int = 20,
) -> DataFrame:
    """Add or replace ``spans`` with each secret's ``kind``, ``start``, ``end`` and ``score``.

    The score is the model's log-likelihood ratio. Three kinds are reported regardless of score:
    ``assign``, a full assignment of 12 or more characters to a name such as ``password``;
    ``access``, a cloud access key; and ``hex``, 16 or more hexadecimal digits. Any other token is
    reported as ``random`` if it contains a letter and meets ``min_token_length`` and ``min_score``.

    Spans are sorted by start offset, then by kind in the order above. Null or empty text yields no
    spans, and long text is not truncated. All rows are preserved, including duplicates. Empty
    input returns an empty DataFrame.
    """

    def score_match(match: Column) -> Column:
        return model.log_likelihood_ratio(match.value)

    def score_assignment(match: Column) -> Column:
        assigned_value = F.regexp_extract(match.value, _ASSIGNMENT, 1)
        return F.when(
            F.length(assigned_value) >= 12, model.log_likelihood_ratio(assigned_value)
        )

    def score_random_token(match: Column) -> Column:
        has_letter = match.value.rlike("[A-Za-z]")
        return let(
            score_match(match),
            lambda score: F.when(has_letter & (score >= min_score), score),
        )

    rules = [
        Rule("assign", _ASSIGNMENT, score_assignment, clue="[:=]"),
        Rule("access", r"AKIA[A-Z\d]{14,}+", score_match),
        Rule("hex", r"[\da-f]{16,}+", score_match),
        Rule(
            "random",
            rf"(?<![\w+/-])[\w+/-]{{{min_token_length:d},}}+",
            score_random_token,
            supplementary=True,
        ),
    ]
    spans = find_spans(sanitize_text(text_column), rules)
    return with_struct_fields(docs, F.struct(spans.alias("spans")), spans="spans")


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) transition as a single index."""

    def encode_state_pairs(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: _N_STATES * F.coalesce(F.get(states, i - 1), F.lit(0))
            + state,
        )

    characters = F.when(token != "", F.split(token, "")).otherwise(F.array())
    return let(
        F.transform(characters, lambda c: F.position(c, F.lit(ALPHABET))),
        encode_state_pairs,
    )


def _log_probabilities(counts: list[float]) -> list[float]:
    totals = [
        sum(counts[start : start + _N_STATES])
        for start in range(0, len(counts), _N_STATES)
    ]
    return [
        math.log(count / totals[transition // _N_STATES])
        for transition, count in enumerate(counts)
    ]
