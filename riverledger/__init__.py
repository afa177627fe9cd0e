"""Update, validate and analyse a river-discharge archive with PySpark."""

__version__ = "0.2.0"
