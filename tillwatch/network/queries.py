"""Network analysis queries. Each takes a Spark session and the path to a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.network import hotspots, rings, terminals
from tillwatch.operators.postcodes import build_postcode_dimension
from tillwatch.sources.tables import TableReader


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals suspected of skimming: many cards used there had their first fraud soon after."""
    return terminals.common_point_of_purchase(TableReader(spark, data_dir).ledger)


def cards_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cards to reissue before fraud occurs: those used at a terminal during a suspected compromise."""
    ledger = TableReader(spark, data_dir).ledger
    return terminals.cards_at_risk(ledger, terminals.common_point_of_purchase(ledger))


def shared_victim_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of terminals at which the same cards had fraud, suggesting a common fraud ring."""
    return terminals.shared_victim_terminals(TableReader(spark, data_dir).ledger)


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate within ten kilometres of every postcode and flag areas well above average."""
    return _load_fraud_hotspots(spark, data_dir).select(
        "postcode", "area_postcodes", "txn_rows", "fraud_rows", "fraud_rate", "hot"
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring fraud hotspots into regions for investigators."""
    return hotspots.hotspot_clusters(_load_fraud_hotspots(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards and terminals connected by repeated fraud into fraud rings."""
    return rings.fraud_rings(TableReader(spark, data_dir).ledger)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from defrauded cards through shared terminals to rank nodes by proximity to known fraud."""
    return rings.fraud_risk_propagation(TableReader(spark, data_dir).ledger)


def _load_fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return hotspots.fraud_hotspots(
        tables.ledger, build_postcode_dimension(tables.read("zip_codes"))
    )
