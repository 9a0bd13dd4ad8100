"""Jobs that persist a sketch or model and compute their results from the stored copy."""

from pyspark.sql import DataFrame, SparkSession

from forgone.operators import profiles, section_model, sketches
from forgone.plans.ledger import Ledger
from forgone.session import checkpoint
from forgone.sources.store import Store


def approx_distinct_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct company group counts for every roll-up of year, mechanism and section."""
    amounts = Ledger(spark, data_dir).item_amounts("mechanism", "section_code")
    with Store(spark, out_dir).publish() as release:
        release.write("group_sketches", sketches.group_sketches(amounts))
    return sketches.roll_up_sketches(release.read("group_sketches"))


def predict_missing_section(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each establishment's industry section, training on those with an industry code.

    The model is saved with its accuracy on held-out groups. No code or label is changed.
    """
    ledger = Ledger(spark, data_dir)
    examples = checkpoint(
        section_model.build_section_examples(ledger.entities, ledger.detail)
    )
    with Store(spark, out_dir).publish() as release:
        release.write("model", section_model.fit_section_model(examples))
        model = release.read("model")
        release.write("suggestions", section_model.predict_sections(examples, model))
        release.write(
            "accuracy.json",
            section_model.evaluate_accuracy(release.read("suggestions")),
        )
    return release.read("suggestions")


def cluster_groups_by_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_clusters: int = 8
) -> DataFrame:
    """Cluster company groups by each mechanism's share of their waivers."""
    shares = profiles.compute_mechanism_shares(
        Ledger(spark, data_dir).item_amounts("mechanism")
    )
    assignments, centroids = profiles.cluster_by_mechanism_shares(shares, n_clusters)
    with Store(spark, out_dir).publish() as release:
        release.write_all({"members": assignments, "centres": centroids})
    return release.read("members")
