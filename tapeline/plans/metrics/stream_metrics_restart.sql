SELECT * FROM {{archive_symbol_metrics}}
