-- The current row of every id of the pos_payments export.
select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
