"""Readers for stop words and tracked terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.schemas import SCHEMAS
from wordtide.sources.tables import read_table

BUILT_IN_STOP_LIST = "korean"

# Fillers, pronouns and question endings that have no topical meaning on Korean forums.
KOREAN_STOP_WORDS = """
    vs 오늘 ㅎ 좀 있나요 이거 왜 분 방금 현직 진짜 요즘 지금 많이 유 정말 질문 어떻게 이 근데
    계신가요 어떤가요 흔한 아시는분 또 있 아 역시 현재 헐 했나요 없나요 참 아닌가요 다 뭔가요
    제일 뭐가 저 때 계속 너무 gt 하면 1 2 3 얼마나 되나요 제 ㅊㅈ 내일 가나요 어제 이런 다시
    저도 제가 혹시 같이 전 잘 있을까요 이게 우 안 부탁드립니다 >좋아하는 중 있나유 좋겠네요
    주세여 추천 자게 그냥 더 와 뭐 이유가 제가에 해주세요 있네요 ㅠ 하고 무슨 가장 하나요
    자게에 자게이 수 추천좀 관련 추천할만한 싶은 것 이유 좋은 분들 있습니다 그 보 엄청 보고 없
    어떤 ㅋㅋㅋㅋㅋㅋㅋㅋ 이번 보면 한 이제 위엄 여자 사람 추천해주세요 않나요 없네요 할 있죠
    이라고 후에 좋나요 입니다 아시는 처음 나온 좋을까요 어디서 ㅊㅈ들 같은 쓰시나요 인가요
    이렇게 있는 하네요 하는분 해도 하는 먼저 어때요 듯 그래도 0 할듯
""".split()


def read_stop_words(
    spark: SparkSession, data_dir: str, stop_list: str | None = None
) -> DataFrame:
    """Read stop words from the ``stop_words`` table, or from ``stop_list`` if given.

    ``stop_list`` is either ``korean`` for the built-in list, or the path of a text file with one word per line.
    """
    if stop_list is None:
        return read_table(spark, data_dir, "stop_words")
    if stop_list == BUILT_IN_STOP_LIST:
        return spark.createDataFrame(
            [(word,) for word in KOREAN_STOP_WORDS], SCHEMAS["stop_words"]
        )
    return spark.read.text(stop_list).toDF("word")


def read_terms(
    spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None
) -> Sequence[str] | DataFrame:
    """Return ``terms`` if given, otherwise the ``track_terms`` table (of any size), or ``()`` if it is empty."""
    if terms is not None:
        return terms
    track_terms = read_table(spark, data_dir, "track_terms")
    return () if track_terms.isEmpty() else track_terms
