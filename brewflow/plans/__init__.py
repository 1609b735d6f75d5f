"""Ready-made jobs over a folder of recorded feed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that write datasets put them in a fresh folder below the session's
shared checkpoint folder (or a given ``output_root``) and return what they
read back.
"""
