"""What subscribers write about, and how they rate the service when they do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions import NOT_AVAILABLE
from switchyard.plans.silver import SILVER_CTES_SQL

# A letter or digit with the letters, digits and combining marks that follow it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def feedback_terms(ratings: DataFrame) -> DataFrame:
    """Every word and two-word phrase of the feedback with the ratings given alongside.

    ``ratings`` is the silver frame.  Returns ``(term, responses, avg_rating,
    low_rating_ratio, high_rating_ratio)``; a response counts once for a term
    however often it repeats it, and repeated rows count each time.
    """
    words = F.transform(F.regexp_extract_all("feedback", F.lit(f"({WORD})"), F.lit(1)), F.lower)
    # The last word has no successor: its pair is NULL and falls away.
    pairs = F.array_compact(F.transform("_words", lambda w, i: F.concat(w, F.lit(" "), F.get("_words", i + 1))))
    terms = (ratings.filter(F.col("rating").isNotNull() & (F.col("feedback") != NOT_AVAILABLE)).select("rating", words.alias("_words"))
             .select("rating", F.explode(F.array_distinct(F.concat("_words", pairs))).alias("term")))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("responses"), F.avg("rating").alias("avg_rating"),
                                     F.avg((F.col("rating") <= 2).cast("int")).alias("low_rating_ratio"),
                                     F.avg((F.col("rating") >= 4).cast("int")).alias("high_rating_ratio"))


# DuckDB statement over the raw tables.
FEEDBACK_TERMS_SQL = SILVER_CTES_SQL + f"""
, w AS (SELECT row_number() OVER () AS id, rating, list_transform(regexp_extract_all(feedback, '{WORD}'), lambda x: lower(x)) AS words
        FROM sr WHERE rating IS NOT NULL AND feedback <> 'Not Available'),
t AS (SELECT id, rating, unnest(words) AS term FROM w
      UNION SELECT id, rating, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) FROM w)
SELECT term, count(*) AS responses, avg(rating) AS avg_rating, avg((rating <= 2)::INT) AS low_rating_ratio, avg((rating >= 4)::INT) AS high_rating_ratio
FROM t GROUP BY term"""
