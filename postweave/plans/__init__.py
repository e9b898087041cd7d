"""Jobs and reports. Each public function takes ``(spark, root, ...)`` where ``root`` is the folder
holding the landed tables, and returns a DataFrame; ``run_*`` functions also write their outputs.
"""
