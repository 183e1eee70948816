"""Daily panel analytics on Spark: from a CSV feed of county case counts to metrics, reports and live views."""
