"""Words that mark complaints in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.words import words_of

#: Scores up to the first are complaints, from the second on praise.
COMPLAINT, PRAISE = 2, 4


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """For every word of a complaint or of praise: how many reviews of each kind use it, and the complaints' share.

    A review counts once for a word however often it repeats it. Title and message are read as
    one text, in which no word goes across. Reviews with a middle score or none are left out.
    """
    scored = reviews.where((F.col("review_score") <= COMPLAINT) | (F.col("review_score") >= PRAISE))
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    used = scored.select((F.col("review_score") <= COMPLAINT).alias("complaint"), F.explode(F.array_distinct(words_of(text))).alias("word"))
    counts = used.groupBy("word").agg(F.count_if("complaint").alias("complaints"), F.count_if(~F.col("complaint")).alias("praises"))
    return counts.withColumn("complaint_share", F.col("complaints") / (F.col("complaints") + F.col("praises")))
