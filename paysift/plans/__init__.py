"""Table-level jobs. Each query function takes ``(spark, data_dir)``, reads the feeds it needs from
``data_dir`` and returns a DataFrame; ``write_*`` jobs also persist their outputs."""
