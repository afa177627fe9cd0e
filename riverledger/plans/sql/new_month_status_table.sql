PIVOT (SELECT basin_id, strftime(month_start, 'class_%Y_%m') AS heading, status_class FROM {grade_new_months})
ON heading
USING max(status_class)
