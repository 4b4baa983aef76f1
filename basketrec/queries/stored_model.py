"""Top-N recommendations and ranking metrics for a model stored as customer and product factors."""

from pyspark.sql import DataFrame, SparkSession

from basketrec.models.base import Customers
from basketrec.models.embeddings import Embeddings
from basketrec.operators import accuracy
from basketrec.operators.lists import LIST_SIZE
from basketrec.operators.ratings import get_rating_triples
from basketrec.operators.splitting import TEST
from basketrec.sources.tables import Tables


def factor_top_n(
    spark: SparkSession,
    data_dir: str,
    size: int = LIST_SIZE,
    customers: Customers = None,
) -> DataFrame:
    """Return the top-N unpurchased products for one customer, a segment or all customers."""
    tables = Tables(spark, data_dir)
    train_ratings = get_rating_triples(tables.ratings)
    model = Embeddings.stored(
        tables.customer_factors, tables.product_factors, train_ratings
    )
    return model.top_products(size, train_ratings, customers).select(
        "customer_id", "rank", "product_id", "score"
    )


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision@5 and recall@5 per customer, ranking all products, and log both means."""
    metrics = accuracy.log_metric_means(
        _compute_ranking_metrics(spark, data_dir), "precision_at_k", "recall_at_k"
    )
    return metrics.select(
        "customer_id", "n_positives", "n_matches", "precision_at_k", "recall_at_k"
    )


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC per customer (how often a test purchase outscores another product) and log the mean."""
    metrics = accuracy.log_metric_means(
        _compute_ranking_metrics(spark, data_dir).filter("n_others > 0"), "auc"
    )
    return metrics.select("customer_id", "n_positives", "n_others", "auc")


def ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's mean AUC, precision and recall as a single row."""
    return accuracy.mean_ranking_quality(_compute_ranking_metrics(spark, data_dir))


def metric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at each precision value and each recall value."""
    return accuracy.metric_distribution(_compute_ranking_metrics(spark, data_dir))


def _compute_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    test_positives = accuracy.filter_positives(
        get_rating_triples(tables.ratings, split=TEST)
    )
    model = Embeddings.stored(
        tables.customer_factors, tables.product_factors, test_positives
    )
    return accuracy.ranking_quality(model.standings(test_positives))
