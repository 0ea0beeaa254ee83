-- Outcome of each refund request: the first request per completed payment is accepted and reopens its order.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), o as (
  select id from pos_orders group by id
), r as (
  select q.seq, q.payment_id, p.id as pid, p.status, p.order_id,
         row_number() over (partition by q.payment_id, p.status = 'completed' order by q.seq) as nth
  from payment_requests q left join p on p.id = q.payment_id
  where q.kind = 'refund'
)
select r.seq,
       case when r.pid is null then 'not_found'
            when r.status is distinct from 'completed' or r.nth > 1 then 'not_completed'
            else 'accepted' end as outcome,
       r.order_id,
       case when r.pid is not null and r.status = 'completed' and r.nth = 1 and o.id is not null then 'open' end as order_status_after
from r left join o on o.id = r.order_id
