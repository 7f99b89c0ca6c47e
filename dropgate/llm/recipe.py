"""Production settings shared by the standalone queries and the corpus pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from dropgate.llm.language_id import LanguageModel, fit_languages, held_out
from dropgate.llm.mixing import plan_mix, cyclic_weights
from dropgate.llm.packing import pack_documents
from dropgate.llm.tokenizing import Vocabulary

log = logging.getLogger(__name__)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SEQUENCE_TOKENS = 2048
SELECTED_SHARE = 0.85
# With 2,048 dimensions, text in an unknown script scores 0 +/- 0.022.
MIN_LANGUAGE_SCORE = 0.05

SURROGATE_KEY_SETTING = "spark.dropgate.surrogateSecret"
_INSECURE_DEFAULT_KEY = "not a secret"


def vocabulary() -> Vocabulary:
    return Vocabulary.named("word_bpe_49k.json", end_id=1, drops_white_space=True)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. Always set one for real data: the default is insecure."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so surrogates are made with a public key", SURROGATE_KEY_SETTING
    )
    return _INSECURE_DEFAULT_KEY


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on labeled documents outside the 20% holdout set."""
    return fit_languages(docs.filter(~held_out(col("doc_id"))))


def plan_source_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS)


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_documents(docs, vocabulary(), SEQUENCE_TOKENS)
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "copy", "ids"),
    )
