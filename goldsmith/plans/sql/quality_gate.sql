-- uses: check_date_parsing, reconcile_row_counts, check_primary_key, check_foreign_key, check_date_order, check_numeric_range, check_allowed_values, check_line_totals, check_weight_sums
SELECT 'check_date_parsing' AS rule, table_name, column_name, 'blocking' AS severity, invalid_rows AS failed_rows, invalid_rows = 0 AS is_valid FROM check_date_parsing
UNION ALL SELECT 'reconcile_row_counts', table_name, '', 'blocking', abs(difference), difference = 0 FROM reconcile_row_counts
UNION ALL SELECT 'check_primary_key', table_name, key_column, 'blocking', null_rows + duplicated_rows, null_rows + duplicated_rows = 0 FROM check_primary_key
UNION ALL SELECT 'check_foreign_key', child_table, child_column, 'blocking', orphan_rows, orphan_rows = 0 FROM check_foreign_key
UNION ALL SELECT 'check_date_order', table_name, end_column, 'blocking', invalid_rows, invalid_rows = 0 FROM check_date_order
UNION ALL SELECT 'check_numeric_range', table_name, column_name, 'blocking', invalid_rows, invalid_rows = 0 FROM check_numeric_range
UNION ALL SELECT 'check_allowed_values', table_name, column_name, 'blocking', invalid_rows, invalid_rows = 0 FROM check_allowed_values
UNION ALL SELECT 'check_line_totals', table_name, '', 'blocking', invalid_rows, invalid_rows = 0 FROM check_line_totals
UNION ALL SELECT 'check_weight_sums', table_name, '', 'warning', invalid_groups, invalid_groups = 0 FROM check_weight_sums
