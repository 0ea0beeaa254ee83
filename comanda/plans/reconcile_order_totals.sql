-- Current orders whose stored subtotal, tax or total differ from the totals recomputed from live lines.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
), s as (
  select o.id, cast(coalesce(sum(l.subtotal) filter (where l.status <> 'cancelled'), 0) as decimal(20,2)) as subtotal
  from o left join l on l.order_id = o.id group by o.id
), r as (
  select id, subtotal, cast(round(subtotal * 0.12, 2) as decimal(20,2)) as tax_amount,
         cast(subtotal + cast(round(subtotal * 0.12, 2) as decimal(20,2)) as decimal(20,2)) as total
  from s
)
select o.id, o.subtotal as stored_subtotal, o.tax_amount as stored_tax_amount, o.total as stored_total,
       r.subtotal, r.tax_amount, r.total
from o join r on r.id = o.id
where o.subtotal is distinct from r.subtotal or o.tax_amount is distinct from r.tax_amount
   or o.total is distinct from r.total
