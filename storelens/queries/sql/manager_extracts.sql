SELECT coalesce(nullif(translate(trim(manager_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz'), ''), 'UNASSIGNED') AS manager,
       store_id, year, fiscal_week, sales::DOUBLE AS net_sales, cost::DOUBLE AS labour_cost
FROM {{_weekly_ledger}}
WHERE lines > 0 OR bookings > 0
