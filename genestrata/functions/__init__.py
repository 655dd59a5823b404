"""``Column`` transformations built entirely from native Spark expressions."""
