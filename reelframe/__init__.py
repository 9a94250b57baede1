"""reelframe: movie catalog, poster colour and rating analytics on Spark.

Composable DataFrame operators (``operators``, ``functions``), readers for the
raw deliveries (``sources``), models (``models``), streaming jobs
(``streaming``) and ready-to-run jobs over a folder of tables (``plans``).
"""

__version__ = "0.1.0"
