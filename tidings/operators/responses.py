"""Feed responses: usable article lists, titles, per-article messages, feed health.

A response body is parsed once into a VARIANT.  A response is usable when its
status is 200 and the body is a JSON object whose ``articles`` member is an
array; everything else (rate limits, server errors, ``{}``, HTML error pages,
truncated JSON) yields no articles.  Parsing never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.json import array_member, is_object, json_kind, member_kind, string_member, with_parsed

OK = 200


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Adds ``_articles`` (array<variant> or null) and ``body_kind``.

    ``body_kind`` is ``usable`` (status 200 and an ``articles`` array),
    ``empty_object`` (status 200, an object without ``articles``), ``corrupt``
    (status 200 otherwise) or ``failed`` (any other status).
    """
    def kind(body: Column) -> Column:
        articles = member_kind(body, "$.articles")
        return (F.when(F.col("status_code") != OK, F.lit("failed"))
                .when(is_object(body) & (articles == "ARRAY"), F.lit("usable"))
                .when(is_object(body) & (articles == "NULL"), F.lit("empty_object"))
                .otherwise(F.lit("corrupt")))

    text = F.when(F.col("status_code") == OK, F.col("body"))
    return with_parsed(responses, text, _articles=lambda body: array_member(body, "$.articles"), body_kind=kind)


def usable_responses(responses: DataFrame) -> DataFrame:
    """Usable responses with their article array ``_articles``."""
    return parsed_responses(responses).where(F.col("body_kind") == "usable")


def ok_responses(responses: DataFrame) -> DataFrame:
    """Usable responses with the number of articles each holds."""
    return usable_responses(responses).select(
        "response_id", "requested_at", F.size("_articles").cast("int").alias("article_count"))


def titles_of(articles: Column) -> Column:
    """Ordered titles of an article array; a null, missing or non-string title gives null."""
    return F.transform(articles, lambda a: string_member(a, "$.title"))


def response_titles(responses: DataFrame) -> DataFrame:
    """One array of titles per usable response, in article order, null titles kept."""
    return usable_responses(responses).select("response_id", "requested_at", titles_of(F.col("_articles")).alias("titles"))


def article_texts() -> Column:
    """The JSON text of each article of a parsed response as it stands in the body; null for unusable responses."""
    texts = F.from_json("body", "struct<articles: array<string>>")["articles"]
    own = F.zip_with(texts, "_articles", lambda text, a: F.when(text.isNull() | (json_kind(a) == "STRING"), F.to_json(a)).otherwise(text))
    return F.when(F.col("body_kind") == "usable", F.coalesce(own, F.transform("_articles", lambda a: F.to_json(a))))


def article_messages(responses: DataFrame) -> DataFrame:
    """One keyless message per article of a usable response: position, title and UTF-8 JSON value.

    The value is the article's own text in the body, so numbers keep all their
    digits; a null article gives a JSON null.
    """
    texts = F.from_json("body", "struct<articles: array<string>>")["articles"]
    return (usable_responses(responses)
            .select("response_id", texts.alias("texts"), F.posexplode("_articles").alias("position", "article"))
            .select("response_id", F.col("position").cast("int").alias("position"),
                    string_member(F.col("article"), "$.title").alias("title"),
                    F.encode(F.coalesce(F.get("texts", "position"), F.to_json("article")), "UTF-8").alias("value")))


def headline_rows(responses: DataFrame) -> DataFrame:
    """Archive rows of usable responses: (timestamp = poll time, news = title or null), one per article."""
    return (usable_responses(responses)
            .select(F.col("requested_at").alias("timestamp"), F.explode("_articles").alias("article"))
            .select("timestamp", string_member(F.col("article"), "$.title").alias("news")))


def headline_origins(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ``(dimension, value, news)``: the countries, categories and outlets that each headline came from.

    Repeats are dropped before the requests are joined.  Responses of an
    unknown request have a null country and category.
    """
    article = F.col("article")
    titles = (usable_responses(responses).select("request_id", F.explode("_articles").alias("article"))
              .select("request_id", string_member(article, "$.title").alias("news"), string_member(article, "$.source.name").alias("outlet"))
              .where("news IS NOT NULL").distinct())
    known = titles.join(requests.select("request_id", "country", "category"), "request_id", "left")
    origins = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in ("country", "category", "outlet")])
    return known.select("news", F.explode(origins).alias("origin")).select("origin.*", "news").distinct()


def feed_health(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and status: responses, usable, empty, corrupt, articles, first and last poll.

    Responses are aggregated before the request attributes are joined, so the
    join sees one row per (request, status) rather than one per response.
    """
    parsed = parsed_responses(responses)
    n_articles = F.coalesce(F.size("_articles"), F.lit(0))
    usable = (F.col("body_kind") == "usable") & (n_articles > 0)
    empty = (F.col("body_kind") == "empty_object") | ((F.col("body_kind") == "usable") & (n_articles == 0))
    agg = (parsed.groupBy("request_id", "status_code")
           .agg(F.count(F.lit(1)).alias("responses"),
                F.count(F.when(usable, 1)).alias("usable"),
                F.count(F.when(empty, 1)).alias("empty"),
                F.count(F.when(F.col("body_kind") == "corrupt", 1)).alias("corrupt"),
                F.coalesce(F.sum(F.when(usable, n_articles)), F.lit(0)).cast("long").alias("articles"),
                F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")))
    attrs = requests.select("request_id", "country", "category")
    return (agg.join(attrs, "request_id", "left")
            .select("request_id", "status_code", "country", "category", "responses", "usable", "empty",
                    "corrupt", "articles", "first_at", "last_at"))


def skipped_by_status(responses: DataFrame) -> DataFrame:
    """Responses that yield no messages, counted per status code and reason."""
    parsed = parsed_responses(responses)
    skipped = parsed.where((F.col("body_kind") != "usable") | (F.size("_articles") == 0))
    return skipped.groupBy("status_code", "body_kind").agg(F.count(F.lit(1)).alias("responses"))


def corrupt_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body cannot be read as an article list."""
    return parsed_responses(responses).where(F.col("body_kind") == "corrupt") \
        .select("response_id", "request_id", "requested_at")


def first_poll_latency(responses: DataFrame) -> DataFrame:
    """Per request: articles seen, and the delay from publication to the first poll that carried them.

    An article is keyed by its URL (its title when the URL is missing).  Each
    (request, article) keeps its earliest poll, so re-polled articles count
    once; the per-request median comes from a mergeable quantile sketch.
    Delays are in seconds and can be negative for publication times stamped
    after the poll.
    """
    articles = usable_responses(responses).select("request_id", "requested_at",
                                                  F.explode("_articles").alias("a"))
    keyed = articles.select(
        "request_id", "requested_at",
        F.coalesce(string_member(F.col("a"), "$.url"), string_member(F.col("a"), "$.title")).alias("article"),
        string_member(F.col("a"), "$.publishedAt").try_cast("timestamp").alias("published_at"),
    ).where(F.col("article").isNotNull())
    first = (keyed.groupBy("request_id", "article")
             .agg(F.min("requested_at").alias("first_poll"), F.min("published_at").alias("published_at")))
    delay = ((F.unix_micros("first_poll") - F.unix_micros("published_at")) / 1e6).alias("latency_s")
    timed = first.select("request_id", F.when(F.col("published_at").isNotNull(), delay).alias("latency_s"))
    return (timed.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("articles"), F.count("latency_s").alias("timed_articles"),
                 F.avg("latency_s").alias("mean_latency_s"),
                 F.percentile_approx("latency_s", 0.5, 10_000).alias("median_latency_s"),
                 F.max("latency_s").alias("max_latency_s")))
