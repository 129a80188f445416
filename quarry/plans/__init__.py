"""End-to-end analyses, one module per domain; ``run_*`` functions take ``(spark, data_dir)``."""
