"""Editorial suggestions: related articles, rubric and project predictions, and topic discovery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.functions.text import extract_distinct_words
from backissue.operators.articles import filter_loaded, with_entries
from backissue.operators.classifier import KeywordModel
from backissue.operators.links import collect_rubric_sets
from backissue.operators.overlap import find_most_similar
from backissue.operators.themes import find_themes, compute_rubric_coverage
from backissue.session import spool
from backissue.sources.dataset import Dataset


def related_articles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each article, return up to ``n`` others sharing at least half their rubrics with it."""
    related = find_most_similar(
        collect_rubric_sets(Dataset(spark, data_dir).read("rubrics_objects")), n
    )
    return related.toDF("object_id", "related_id", "n_shared", "similarity")


def suggest_rubrics(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Predict the top ``n`` rubrics from the text of each unlabeled or held-out article."""
    dataset = Dataset(spark, data_dir)
    labels = collect_rubric_sets(dataset.read("rubrics_objects")).toDF(
        "obj_id", "labels"
    )
    features = filter_loaded(dataset.read("articles")).select("obj_id", _word_hashes())
    samples, _ = spool(
        features.join(labels, "obj_id", "left").select("*", _assign_split("labels"))
    )
    model = KeywordModel.fit(samples.where("subset = 'training'"))
    predictions = model.predict(samples.where("subset != 'training'").drop("labels"), n)
    return predictions.selectExpr(
        "obj_id", "seq_no", "subset", "label AS rubric_id", "score"
    )


def fill_missing_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a project from the text of each unlabeled or held-out article."""
    articles = filter_loaded(Dataset(spark, data_dir).read("articles"))
    labeled = with_entries(articles, "projects", ["id"]).selectExpr(
        "*", "get(entries.id, 0) AS true_project_id"
    )
    samples = labeled.select(
        "obj_id", _assign_split("true_project_id"), "true_project_id", _word_hashes()
    )
    samples, _ = spool(samples)
    training = samples.where("subset = 'training'").withColumn(
        "labels", F.array("true_project_id")
    )
    predictions = KeywordModel.fit(training).predict(
        samples.where("subset != 'training'"), 1
    )
    return predictions.selectExpr(
        "obj_id", "subset", "true_project_id", "label AS project_id", "confidence"
    )


def discover_topics(
    spark: SparkSession, data_dir: str, min_articles: int = 5
) -> DataFrame:
    """Find recurring topics in loaded articles and flag those no rubric covers as candidates."""
    dataset = Dataset(spark, data_dir)
    return _build_topic_report(
        filter_loaded(dataset.read("articles")),
        dataset.read("rubrics_objects"),
        min_articles,
    )


def feature_topics(
    spark: SparkSession, data_dir: str, min_articles: int = 5
) -> DataFrame:
    """Find recurring topics in feature articles and flag those no rubric covers as candidates."""
    dataset = Dataset(spark, data_dir)
    articles = dataset.read("feature_articles").withColumnRenamed(
        "article_id", "obj_id"
    )
    links = dataset.read("feature_links").selectExpr(
        "*", "article_id object_id", "'article' kind"
    )
    return _build_topic_report(articles, links, min_articles)


def _build_topic_report(
    articles: DataFrame, links: DataFrame, min_articles: int
) -> DataFrame:
    rubric_sets = collect_rubric_sets(links).join(articles, "obj_id", "left_semi")
    topics = compute_rubric_coverage(
        *find_themes(articles.select("obj_id", _words())), rubric_sets
    )
    return topics.withColumnRenamed("theme", "topic_id").withColumn(
        "is_candidate",
        (F.col("n_articles") >= min_articles) & (F.col("coverage") < 0.5),
    )


def _words() -> Column:
    return extract_distinct_words("title", "full_text").alias("words")


def _word_hashes() -> Column:
    """Hash words to reduce storage and shuffle size, since the classifier never outputs them."""
    return F.transform(_words(), lambda word: F.xxhash64(word)).alias("words")


def _assign_split(label_column: str) -> Column:
    """Assign each article to a split, holding out a fifth of the labeled ones for evaluation."""
    return F.expr(f"""CASE WHEN {label_column} IS NULL THEN 'unlabeled'
                 WHEN right(obj_id, 1) IN ('0', '1') THEN 'held_out'
                 ELSE 'training' END AS subset""")
