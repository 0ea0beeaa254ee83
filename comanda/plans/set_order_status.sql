-- Outcome of each order status request, the status after it, and closed_at after it.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), r as (
  select s.seq, s.ts, s.target_id, s.status, o.id as oid, o.closed_at,
         s.status in ('open', 'in_progress', 'ready', 'delivered', 'paid', 'cancelled') as valid
  from status_requests s left join o on o.id = s.target_id
  where s.target = 'order'
), acc as (
  select seq, target_id, status, closed_at,
         last_value(case when status in ('paid', 'cancelled') then ts end ignore nulls)
           over (partition by target_id order by seq rows between unbounded preceding and current row) as closed
  from r where oid is not null and valid
)
select r.seq,
       case when r.oid is null then 'not_found' when r.valid is not true then 'invalid_value' else 'accepted' end as outcome,
       r.target_id as order_id, acc.status as status_after, coalesce(acc.closed, acc.closed_at) as closed_at_after
from r left join acc on acc.seq = r.seq
