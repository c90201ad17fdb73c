"""Text-feature jobs over `request_log` (and `documents`), with stop words from `model_params`."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.functions import text as X
from weblogs.functions.columns import clean_text as _clean
from weblogs.model.pipeline import FEATURES, KEPT, TERMS, featurizer, read_params, vectorizer_stages
from weblogs.model.explain import nonzero_entries, vocabulary_column
from weblogs.model.train import fit_vocabulary as _fit_vocabulary
from weblogs.model.train import idf_column
from weblogs.schema import REQUEST_FIELDS
from weblogs.session import spread
from weblogs.sources import tables as T


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return read_params(T.model_params(spark, data_dir)).stop_words


def record_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's request fields as one JSON object string (label and key left out)."""
    return spread(T.request_log(spark, data_dir)).select("request_id", X.record_json().alias("text"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user agent normalized for tokenizing."""
    return spread(T.request_log(spark, data_dir)).select("request_id", "user_agent", _clean("user_agent").alias("cleaned"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(T.request_log(spark, data_dir)).select("request_id", X.tokenize(X.record_text()).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    feat = featurizer(None, _stop_words(spark, data_dir))
    return feat.transform(spread(T.request_log(spark, data_dir))).select("request_id", F.col(KEPT).alias("tokens"))


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    feat = featurizer(None, _stop_words(spark, data_dir))
    return feat.transform(spread(T.request_log(spark, data_dir))).select("request_id", F.col(TERMS).alias("terms"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4,000 unigram and bigram terms of largest total count over all log records."""
    feat = featurizer(None, _stop_words(spark, data_dir))
    return _fit_vocabulary(feat.transform(spread(T.request_log(spark, data_dir))).select(TERMS), 4000)


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term over the log records."""
    logs = spread(T.request_log(spark, data_dir))
    n = logs.count()
    vocab = fit_vocabulary(spark, data_dir)
    return vocab.select("term", "doc_freq", idf_column(n).alias("idf"))


def document_tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same vocabulary and IDF fitted on free-text documents."""
    docs = spread(T.read_table(spark, data_dir, "documents"))
    n = docs.count()
    feat = featurizer("`text`", _stop_words(spark, data_dir))
    vocab = _fit_vocabulary(feat.transform(docs.select("text")).select(TERMS), 4000)
    return vocab.select("term", "term_count", "doc_freq", idf_column(n).alias("idf"))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized TF-IDF weights of each record over the model's vocabulary, in long form.

    One row per record and model term with a nonzero weight. The vectors are
    built by MLlib stages on the executors; only their nonzero entries are unpacked.
    """
    params = read_params(T.model_params(spark, data_dir))
    pipe = PipelineModel(featurizer(None, params.stop_words).stages + vectorizer_stages(params.terms, params.idf))
    vec = pipe.transform(spread(T.request_log(spark, data_dir)).select("request_id", *REQUEST_FIELDS))
    pairs = vec.select("request_id", F.inline(nonzero_entries(FEATURES)))
    return pairs.select("request_id", vocabulary_column(params.terms)[F.col("indices")].alias("term"), F.col("values").alias("weight"))


# Reference SQL (DuckDB dialect) over views named as the tables.
def _record_text_sql(fields: list[str]) -> str:
    parts = [f"CASE WHEN \"{f}\" IS NOT NULL THEN '{f} ' || CAST(\"{f}\" AS VARCHAR) END" for f in fields]
    return "concat_ws(' ', " + ", ".join(parts) + ")"


def _tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}')"


STOP_WORDS_CTE = "sw AS (SELECT coalesce(list(DISTINCT term), []) AS sw FROM model_params WHERE kind = 'stop_word')"


def terms_sql(source: str, text: str, keep: str) -> str:
    """DuckDB rows `keep..., tokens, kept, terms` of a source relation, with stop words from `sw`."""
    return (
        f"SELECT {keep}, tokens, kept, list_concat(kept, list_transform(range(1, len(kept)), "
        "lambda i: kept[i] || ' ' || kept[i + 1])) AS terms FROM ("
        f"SELECT {keep}, tokens, list_filter(tokens, lambda x: NOT list_contains(sw, x)) AS kept FROM ("
        f"SELECT {keep}, {_tokens_sql(text)} AS tokens FROM {source}) CROSS JOIN sw)"
    )


RECORD_TEXT = _record_text_sql(REQUEST_FIELDS)
_LOG_TERMS = terms_sql("request_log", RECORD_TEXT, "request_id")


def _json_member(f: str) -> str:
    return f"CASE WHEN \"{f}\" IS NOT NULL THEN '\"{f}\":' || CAST(to_json(\"{f}\") AS VARCHAR) END"


RECORD_TO_TEXT_SQL = (
    "SELECT request_id, '{' || concat_ws(',', "
    + ", ".join(_json_member(f) for f in REQUEST_FIELDS)
    + ") || '}' AS text FROM request_log"
)
CLEAN_TEXT_SQL = (
    "SELECT request_id, user_agent, trim(lower(regexp_replace(regexp_replace(user_agent, "
    "'[|={}\\[\\]:,\"'']', ' ', 'g'), '\\s+', ' ', 'g'))) AS cleaned FROM request_log"
)
TOKENIZE_SQL = f"SELECT request_id, {_tokens_sql(RECORD_TEXT)} AS tokens FROM request_log"
REMOVE_STOP_WORDS_SQL = f"WITH {STOP_WORDS_CTE} SELECT request_id, kept AS tokens FROM ({_LOG_TERMS})"
NGRAM_TERMS_SQL = f"WITH {STOP_WORDS_CTE} SELECT request_id, terms FROM ({_LOG_TERMS})"


def vocabulary_sql(terms_relation: str) -> str:
    """Top-4,000 terms by total count of a relation with columns `rid, terms`."""
    return (
        "SELECT term, term_count, doc_freq, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index "
        "FROM (SELECT term, CAST(count(*) AS BIGINT) AS term_count, CAST(count(DISTINCT rid) AS BIGINT) AS doc_freq "
        f"FROM (SELECT rid, unnest(terms) AS term FROM ({terms_relation})) GROUP BY term "
        "ORDER BY term_count DESC, term LIMIT 4000)"
    )


_LOG_VOCAB = vocabulary_sql(terms_sql("(SELECT row_number() OVER () AS rid, * FROM request_log)", RECORD_TEXT, "rid"))
FIT_VOCABULARY_SQL = f"WITH {STOP_WORDS_CTE} {_LOG_VOCAB}"
FIT_IDF_SQL = (
    f"WITH {STOP_WORDS_CTE} SELECT term, doc_freq, "
    "ln((1 + (SELECT count(*) FROM request_log)) / (1 + doc_freq)) + 1 AS idf "
    f"FROM ({_LOG_VOCAB})"
)
DOCUMENT_TFIDF_VOCABULARY_SQL = (
    f"WITH {STOP_WORDS_CTE} SELECT term, term_count, doc_freq, "
    "ln((1 + (SELECT count(*) FROM documents)) / (1 + doc_freq)) + 1 AS idf FROM ("
    + vocabulary_sql(terms_sql("(SELECT row_number() OVER () AS rid, * FROM documents)", '"text"', "rid"))
    + ")"
)
TFIDF_TRANSFORM_SQL = (
    f"WITH {STOP_WORDS_CTE}, m AS (SELECT DISTINCT term, idf FROM model_params WHERE kind = 'term'), "
    "r AS (SELECT row_number() OVER () AS rid, * FROM request_log), "
    f"t AS ({terms_sql('r', RECORD_TEXT, 'rid, request_id')}), "
    "v AS (SELECT rid, request_id, term, count(*) * any_value(idf) AS v "
    "FROM (SELECT rid, request_id, unnest(terms) AS term FROM t) JOIN m USING (term) GROUP BY rid, request_id, term) "
    "SELECT request_id, term, weight FROM (SELECT request_id, term, v / sqrt(sum(v * v) OVER (PARTITION BY rid)) "
    "AS weight FROM v WHERE v IS NOT NULL) WHERE weight <> 0"
)
