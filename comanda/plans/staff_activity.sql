-- Orders and payments per staff member and shift, by comparing each with all shifts of its creator.
with act as (
  select 'o' || id as act, created_at, c.staff_id, 1 as o, 0 as p
  from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1)
  join (select order_id, staff_id from created_by where order_id is not null
        qualify row_number() over (partition by order_id order by id desc) = 1) c on c.order_id = id
  union all
  select 'p' || id, created_at, c.staff_id, 0, 1
  from (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1)
  join (select payment_id, staff_id from created_by where payment_id is not null
        qualify row_number() over (partition by payment_id order by id desc) = 1) c on c.payment_id = id
), placed as (
  select a.*, case when s.ends_at is null or s.ends_at > a.created_at then s.id end as shift_id
  from act a left join staff_shifts s on s.staff_id = a.staff_id and s.starts_at <= a.created_at
  where a.staff_id is not null
  qualify row_number() over (partition by a.act order by s.starts_at desc nulls last, s.id desc) = 1
), every as (
  select staff_id, shift_id, o, p from placed union all select staff_id, id, 0, 0 from staff_shifts
)
select e.staff_id, e.shift_id, any_value(m.name), sum(o)::bigint, sum(p)::bigint
from every e left join staff_members m on m.id = e.staff_id group by 1, 2
