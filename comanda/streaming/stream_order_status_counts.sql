-- Current orders per stored status, after the whole export has streamed in.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
)
select status, count(*) as count from o group by status
