"""Reference model predictions, computed on dense matrices from the parameters that a query returns."""

import numpy as np
import pandas as pd


def read_splits(
    input_dir: str, kind: str = "quantity"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = pd.read_parquet(f"{input_dir}/ratings.parquet").query(
        "rating_kind == @kind"
    )
    return ratings.query("split == 'train'"), ratings.query("split == 'test'")


def score_matrix(parameters: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Score all customer-product pairs by factor dot product, including biases and implicit feedback if present."""
    customers, products = (
        parameters[parameters.entity == entity].set_index("id").sort_index()
        for entity in ("customer", "product")
    )
    assert list(customers.index) == sorted(set(train.customer_id))
    assert list(products.index) == sorted(set(train.product_id))
    scores = pd.DataFrame(0.0, customers.index, products.index)
    customer_factors = np.stack(customers.factors)
    if "implicit_factors" in parameters:
        interactions = cells_of(train, scores)
        customer_factors = customer_factors + interactions @ np.stack(
            products.implicit_factors
        ) / np.sqrt(interactions.sum(axis=1, keepdims=True))
    if "bias" in parameters:
        scores += np.add.outer(customers.bias.to_numpy(), products.bias.to_numpy())
    scores += customer_factors @ np.stack(products.factors).T
    assert np.isfinite(scores.to_numpy()).all()
    return scores


def cells_of(pairs: pd.DataFrame, scores: pd.DataFrame) -> np.ndarray:
    rows = scores.index.get_indexer(pairs.customer_id)
    columns = scores.columns.get_indexer(pairs.product_id)
    is_known = (rows >= 0) & (columns >= 0)
    mask = np.zeros(scores.shape, bool)
    mask[rows[is_known], columns[is_known]] = True
    return mask


def predict_ratings(
    parameters: pd.DataFrame, train: pd.DataFrame, pairs: pd.DataFrame
) -> np.ndarray:
    scores = score_matrix(parameters, train)
    mean = train.rating.mean()
    biases = parameters.set_index(["entity", "id"]).get("bias")

    def predict(customer: int, product: int) -> float:
        if customer in scores.index and product in scores.columns:
            return scores.at[customer, product] + (0 if biases is None else mean)
        if biases is None:
            return mean
        return (
            mean
            + biases.get(("customer", customer), 0)
            + biases.get(("product", product), 0)
        )

    return np.clip(
        list(map(predict, pairs.customer_id, pairs.product_id)),
        train.rating.min(),
        train.rating.max(),
    )


def rmse(predictions, pairs: pd.DataFrame) -> float:
    return float(np.sqrt(np.mean((predictions - pairs.rating) ** 2)))


def sequential_baseline_rmse(
    ratings_df: pd.DataFrame, fold: int, learning_rates: pd.Series
) -> np.ndarray:
    """Return validation and training RMSE for each learning rate after 15, 20 and 30 epochs of sequential SGD."""
    ratings_df = ratings_df.sort_values(["customer_id", "product_id"])
    customers, products = (
        ratings_df[key].factorize()[0] for key in ("customer_id", "product_id")
    )
    ids = np.column_stack([customers, products + len(ratings_df)])
    is_train = (ratings_df.fold != fold).to_numpy()
    ratings = ratings_df.rating.to_numpy()
    learning_rates = learning_rates.to_numpy()
    mean = ratings[is_train].mean()
    biases = np.zeros((2 * len(ratings_df), len(learning_rates)))
    rmse_values = []
    for epoch in range(1, 31):
        for pair, rating in zip(ids[is_train], ratings[is_train]):
            pair_biases = biases[pair]
            biases[pair] = pair_biases + learning_rates * (
                rating - mean - pair_biases[0] - pair_biases[1] - 0.02 * pair_biases
            )
        if epoch in (15, 20, 30):
            predictions = np.clip(
                mean + biases[ids].sum(axis=1),
                ratings[is_train].min(),
                ratings[is_train].max(),
            )
            squared_errors = (predictions - ratings[:, None]) ** 2
            rmse_values.append(
                np.sqrt(
                    [
                        squared_errors[~is_train].mean(axis=0),
                        squared_errors[is_train].mean(axis=0),
                    ]
                ).T
            )
    return np.vstack(rmse_values)


def popularity_scores(train: pd.DataFrame) -> pd.DataFrame:
    buyer_counts = train.groupby("product_id").size()
    customers = np.unique(train.customer_id)
    return pd.DataFrame(
        np.tile(buyer_counts.to_numpy(float), (len(customers), 1)),
        customers,
        buyer_counts.index,
    )


def mean_ranking_metrics(
    scores: pd.DataFrame, ratings: pd.DataFrame
) -> dict[str, float]:
    metrics = []
    for row, relevant in zip(
        scores.to_numpy().round(9), cells_of(ratings[ratings.rating > 0], scores)
    ):
        if relevant.any():
            hits = relevant[np.argsort(-row, kind="stable")[:5]].sum()
            auc = (
                np.nan
                if relevant.all()
                else (
                    1 + np.sign(np.subtract.outer(row[relevant], row[~relevant]))
                ).mean()
                / 2
            )
            metrics.append(
                dict(auc=auc, precision=hits / 5, recall=hits / relevant.sum())
            )
    return pd.DataFrame(metrics).mean().to_dict()


def recommend_top_five(
    scores: pd.DataFrame, train: pd.DataFrame
) -> dict[int, list[int]]:
    unseen = scores.round(9).mask(cells_of(train, scores))
    return {
        customer: list((-row.dropna()).sort_values(kind="stable").index[:5])
        for customer, row in unseen.iterrows()
    }
