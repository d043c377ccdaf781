"""matspark: Spark jobs for a 2D-materials property database.

The package turns sparse key-value property tables and packed atomic
structures into per-material feature tables, crystal descriptors,
statistics, composition models and nearest-material recommendations.
Every job is a DataFrame plan; Python runs on executors only where a
binary blob or a forest model needs it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
