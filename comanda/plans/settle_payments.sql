-- Outcome of each pay request: the first valid request per order wins, later ones are already_paid;
-- accepted payments are numbered after the existing payments.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), stats as (
  select max(id) as max_id, count(distinct id) as n from pos_payments
), r as (
  select q.seq, q.ts, q.order_id, q.amount_paid, o.id as oid, o.total,
         case when o.id is null then 'not_found'
              when o.status = 'paid' then 'already_paid'
              when o.status = 'cancelled' then 'order_cancelled'
              when q.amount_paid is null or q.amount_paid < o.total then 'insufficient_amount'
              when coalesce(q.method, 'cash') not in ('cash', 'card', 'transfer', 'mixed') then 'invalid_value'
              else 'accepted' end as own
  from payment_requests q left join o on o.id = q.order_id
  where q.kind = 'pay'
), w as (
  select order_id, min(seq) as winner from r where own = 'accepted' group by order_id
), f as (
  select r.*, case when r.oid is not null and r.seq > w.winner then 'already_paid' else r.own end as outcome
  from r left join w on w.order_id = r.order_id
), acc as (
  select seq, ts, row_number() over (order by seq) as rk from f where outcome = 'accepted'
)
select f.seq, f.outcome, stats.max_id + acc.rk as payment_id,
       case when acc.rk is not null
            then printf('PAY-%s-%04d', strftime(acc.ts at time zone 'UTC', '%Y%m%d'), stats.n + acc.rk) end as payment_number,
       case when acc.rk is not null then cast(f.amount_paid - f.total as decimal(10,2)) end as change_given
from f left join acc on acc.seq = f.seq cross join stats
