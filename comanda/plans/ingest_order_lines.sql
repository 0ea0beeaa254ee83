-- The current row of every id of the order_lines export.
select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
