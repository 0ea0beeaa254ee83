-- The current row of every id of the pos_orders export.
select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
