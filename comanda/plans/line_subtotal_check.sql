-- Current lines whose stored subtotal is null or differs from unit_price * quantity - discount.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select id, unit_price, quantity, discount_amount, subtotal as stored_subtotal,
       cast(unit_price * quantity - coalesce(discount_amount, 0) as decimal(22,2)) as subtotal
from l
where l.subtotal is null
   or l.subtotal is distinct from cast(unit_price * quantity - coalesce(discount_amount, 0) as decimal(22,2))
