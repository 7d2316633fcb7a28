"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the tables.

Each constant states what one job returns in the plainest form: windows
instead of aggregates, the unfiltered self-join for similar films and the
full customer x film product for candidates. The test suite runs them in
DuckDB and compares them with the Spark jobs, so the distributed rewrites are
checked against an independent formulation.
"""

from __future__ import annotations

from rentalens.sources.schemas import COPY_KEYS, SCHEMAS, SOURCE_TABLES

_R = "(select distinct * from rental)"
_P = "(select distinct * from payment)"
_FC = "(select distinct film_id, category_id from film_category)"
_FA = "(select distinct film_id, actor_id from film_actor)"

TOP_FILMS_BY_CATEGORY_SQL = f"""
with c as (
  select fc.category_id, fc.film_id, count(distinct r.rental_id) as rentals
  from {_R} r
  join inventory i on r.inventory_id = i.inventory_id
  join {_FC} fc on i.film_id = fc.film_id
  where r.rental_date between timestamp '2005-01-01 00:00:00' and timestamp '2006-06-30 00:00:00'
  group by 1, 2
), k as (
  select *, row_number() over (partition by category_id order by rentals desc, film_id) as ranked
  from c
)
select category_id, film_id, rentals, ranked from k where ranked <= 10
"""

RENTAL_PERIOD_FILTER_SQL = f"""
select * from {_R} r
where rental_date between timestamp '2005-01-01 00:00:00' and timestamp '2006-06-30 00:00:00'
"""

LATE_RENTAL_AUDIT_SQL = f"""
select rental_id, customer_id, rental_date, last_update,
       (epoch_us(last_update) - epoch_us(rental_date)) // 86400000000 as delay_days
from {_R} r
where rental_date <= timestamp '2007-01-01 00:00:00' and last_update > timestamp '2007-01-01 00:00:00'
"""

_MONTHLY = f"""
monthly as (
  select r.customer_id, date_trunc('month', r.rental_date) as rental_month,
         cast(sum(p.amount) as decimal(15,2)) as amount
  from {_R} r join {_P} p on r.rental_id = p.rental_id
  where r.rental_date between timestamp '2005-01-01 00:00:00' and timestamp '2005-12-31 00:00:00'
  group by 1, 2
),
totals as (
  select customer_id, cast(sum(amount) as decimal(15,2)) as total_amount from monthly group by 1
),
cuts as (
  select quantile_cont(total_amount::double, 0.1) as ten_perc,
         quantile_cont(total_amount::double, 0.9) as ninety_perc
  from totals
),
band as (
  select customer_id, total_amount, ten_perc, ninety_perc,
         (total_amount > ten_perc and total_amount < ninety_perc) as is_inlier
  from totals, cuts
)"""

MONTHLY_CUSTOMER_VALUE_SQL = f"with {_MONTHLY} select * from monthly"

CUSTOMER_VALUE_BAND_SQL = f"with {_MONTHLY} select * from band"


def _store_value(inliers: bool) -> str:
    return f"""with {_MONTHLY}
select c.store_id, m.rental_month, sum(m.amount)::double / count(*) as average_amount
from monthly m
join band b on m.customer_id = b.customer_id and b.is_inlier = {str(inliers).lower()}
join renter c on m.customer_id = c.customer_id
group by 1, 2
order by 1, 2
"""


STORE_MONTHLY_VALUE_SQL = _store_value(False)
STORE_MONTHLY_VALUE_TRIMMED_SQL = _store_value(True)


def _activity(rental: str) -> str:
    return f"""
activity as (
  select c.customer_id, r.rental_id, r.rental_date, r.inventory_id, p.payment_id, p.amount,
         min(r.rental_date) over (partition by c.customer_id) as first_rental_date
  from renter c
  left join (select distinct rental_id, customer_id, rental_date, inventory_id from {rental}) r
    on c.customer_id = r.customer_id
  left join (select distinct payment_id, rental_id, amount from payment) p
    on r.rental_id = p.rental_id
)"""


def _lifecycle_ctes(rental: str, once_per_rental: bool = False) -> str:
    gap_rows = ("(select distinct customer_id, rental_id, rental_date from activity)"
                if once_per_rental else "activity")
    return f"""{_activity(rental)},
revenue as (
  select customer_id,
    cast(sum(case when rental_date between first_rental_date
                   and first_rental_date + interval 30 day then amount end) as decimal(15,2))
      as first_30_day_revenue,
    cast(sum(amount) as decimal(15,2)) as total_revenue
  from activity group by 1
),
titled as (
  select r.customer_id, r.rental_id, r.rental_date, i.film_id, f.title
  from (select distinct rental_id, customer_id, rental_date, inventory_id from {rental}) r
  left join inventory i on r.inventory_id = i.inventory_id
  left join film f on i.film_id = f.film_id
),
ends as (
  select customer_id,
    max(case when a = 1 then title end) as first_film,
    max(case when b = 1 then title end) as last_film,
    max(rental_date) as last_rental_date
  from (select *,
          row_number() over (partition by customer_id order by rental_date, rental_id) as a,
          row_number() over (partition by customer_id order by rental_date desc, rental_id desc)
            as b
        from titled) x
  group by 1
),
gaps as (
  select customer_id,
    avg(datediff('day', rental_date::date, nxt::date))::double as avg_days_between_rentals
  from (select customer_id, rental_date,
               lead(rental_date) over (partition by customer_id order by rental_date) as nxt
        from {gap_rows}) g
  group by 1
),
actor_rentals as (
  select c.customer_id, fa.actor_id, count(distinct r.rental_id) as n
  from renter c
  left join (select distinct rental_id, customer_id, inventory_id from {rental}) r
    on c.customer_id = r.customer_id
  left join inventory i on r.inventory_id = i.inventory_id
  left join {_FA} fa on i.film_id = fa.film_id
  group by 1, 2
),
actors as (
  select customer_id,
    to_json(list({{'rank': rnk, 'actor_id': actor_id}} order by rnk))::varchar
      as top_3_favourite_actors
  from (select *, row_number() over (partition by customer_id
                                     order by n desc, actor_id asc nulls last) as rnk
        from actor_rentals) x
  where rnk <= 3
  group by 1
),
lifecycle as (
  select c.customer_id, v.first_30_day_revenue, v.total_revenue, e.first_film, e.last_film,
         g.avg_days_between_rentals, e.last_rental_date, a.top_3_favourite_actors
  from renter c
  left join revenue v on c.customer_id = v.customer_id
  left join ends e on c.customer_id = e.customer_id
  left join gaps g on c.customer_id = g.customer_id
  left join actors a on c.customer_id = a.customer_id
)"""


def lifecycle_sql(rental: str = "rental", once_per_rental: bool = False) -> str:
    """Lifecycle rows of every renter over the given rental relation."""
    return f"with {_lifecycle_ctes(rental, once_per_rental)} select * from lifecycle"


_TIER = """case when first_30_day_revenue is null then 'did_not_purchase'
     when first_30_day_revenue >= p90 then 'platinum'
     when first_30_day_revenue >= p60 then 'gold'
     when first_30_day_revenue >= p30 then 'silver'
     else 'bronze' end"""

_TIER_CUTS = """select quantile_cont(first_30_day_revenue::double, 0.3) as p30,
         quantile_cont(first_30_day_revenue::double, 0.6) as p60,
         quantile_cont(first_30_day_revenue::double, 0.9) as p90
  from {rel} where first_30_day_revenue is not null"""

CUSTOMER_ACTIVITY_SQL = f"with {_activity('rental')} select * from activity"
CUSTOMER_REVENUE_SQL = f"with {_lifecycle_ctes('rental')} select * from revenue"
CUSTOMER_TIERS_SQL = f"""with {_lifecycle_ctes('rental')},
cuts as ({_TIER_CUTS.format(rel='revenue')})
select customer_id, first_30_day_revenue, p30, p60, p90, {_TIER} as tier_rank
from revenue, cuts
"""
FIRST_LAST_RENTAL_SQL = f"""with {_lifecycle_ctes('rental')}
select c.customer_id, e.first_film, e.last_film, e.last_rental_date
from renter c left join ends e on c.customer_id = e.customer_id
"""
RENTAL_CADENCE_SQL = f"with {_lifecycle_ctes('rental')} select * from gaps"
TOP_ACTORS_SQL = f"""with {_lifecycle_ctes('rental')}
select c.customer_id, a.top_3_favourite_actors
from renter c left join actors a on c.customer_id = a.customer_id
"""
CUSTOMER_LIFECYCLE_SQL = lifecycle_sql()
CUSTOMER_LIFECYCLE_ONCE_PER_RENTAL_SQL = lifecycle_sql(once_per_rental=True)


def tiered_sql(lifecycle_query: str) -> str:
    """Tiers over every non-NULL first-30-day revenue of a lifecycle query's rows."""
    return f"""with lc as ({lifecycle_query}),
cuts as ({_TIER_CUTS.format(rel='lc')})
select customer_id, first_30_day_revenue, total_revenue, first_film, last_film,
       avg_days_between_rentals, last_rental_date, top_3_favourite_actors, {_TIER} as tier_rank
from lc, cuts
"""


CUSTOMER_LIFECYCLE_TIERED_SQL = tiered_sql(CUSTOMER_LIFECYCLE_SQL)

LIFECYCLE_STREAM_SQL = f"""{CUSTOMER_LIFECYCLE_SQL}
where customer_id in (select customer_id from rental)
"""

_HISTORY = f"""
history as (
  select r.customer_id, r.rental_id, r.inventory_id, i.film_id, f.title, f.description
  from (select distinct rental_id, customer_id, inventory_id from rental) r
  join renter c on r.customer_id = c.customer_id
  join inventory i on r.inventory_id = i.inventory_id
  join film f on i.film_id = f.film_id
),
tokens as (
  select distinct film_id, desc_word
  from (select film_id, unnest(string_split(lower(description), ' ')) as desc_word
        from (select distinct film_id, description from history) d
        where description <> '') w
  where desc_word not in ('a', 'an', 'and', 'in', 'the', 'of', 'who')
),
similar_pairs as (
  select a.film_id, b.film_id as matched_film_id, count(*) as word_matches
  from tokens a join tokens b on a.desc_word = b.desc_word and a.film_id <> b.film_id
  group by 1, 2
  having count(*) >= 6
),
cat_points as (
  select h.customer_id, fc.category_id, count(*) as points
  from history h join {_FC} fc on h.film_id = fc.film_id group by 1, 2
),
act_points as (
  select h.customer_id, fa.actor_id, count(*) as points
  from history h join {_FA} fa on h.film_id = fa.film_id group by 1, 2
),
fav_category as (
  select hc.customer_id, b.category_id as top_category, coalesce(b.points, 0) as category_points
  from (select distinct customer_id from history) hc
  left join (select *, row_number() over (partition by customer_id
                                          order by points desc, category_id) as rn
             from cat_points) b
    on hc.customer_id = b.customer_id and b.rn = 1
),
fav_actor as (
  select hc.customer_id, b.actor_id as top_actor, coalesce(b.points, 0) as actor_points
  from (select distinct customer_id from history) hc
  left join (select *, row_number() over (partition by customer_id
                                          order by points desc, actor_id) as rn
             from act_points) b
    on hc.customer_id = b.customer_id and b.rn = 1
),
profile as (
  select h.customer_id, fc.top_category, fa.top_actor,
         list(h.film_id order by h.film_id) as films, count(distinct h.film_id) as film_count
  from history h
  join fav_category fc on h.customer_id = fc.customer_id
  join fav_actor fa on h.customer_id = fa.customer_id
  group by 1, 2, 3
),
film_totals as (
  select i.film_id, cast(sum(p.amount) as decimal(15,2)) as amount,
         count(distinct p.rental_id) as rentals, count(distinct p.customer_id) as customers
  from {_P} p
  join (select distinct rental_id, inventory_id from rental) r on p.rental_id = r.rental_id
  join inventory i on r.inventory_id = i.inventory_id
  group by 1
),
metric_ranks as (
  select film_id, amount::double / customers as amount_per_customer,
         dense_rank() over (order by amount desc) as amount_position,
         dense_rank() over (order by rentals desc) as rentals_position,
         dense_rank() over (order by (cast(amount * 100 as hugeint)
                                      * cast(1000000000000000000 as hugeint)) // customers desc)
           as apc_position
  from film_totals
),
rankings as (
  select film_id, wr as film_performance_weighted_avg_rank,
         dense_rank() over (order by wr) as film_overall_performance
  from (select film_id, (2 * amount_position + rentals_position + 2 * apc_position) // 5 as wr
        from metric_ranks
        where film_id in (select film_id from film_category)
          and film_id in (select film_id from film_actor)) w
),
keyword as (
  select distinct h.customer_id, s.matched_film_id
  from history h join similar_pairs s on h.film_id = s.film_id
),
candidates as (
  select p.customer_id, x.film_id, fc.category_id, p.top_category, p.top_actor,
         x.film_overall_performance, x.film_performance_weighted_avg_rank,
         case when fc.category_id = p.top_category then 1 else 0 end as category_match,
         case when exists (select 1 from {_FA} fa
                           where fa.film_id = x.film_id and fa.actor_id = p.top_actor)
              then 1 else 0 end as actor_match,
         case when exists (select 1 from keyword k
                           where k.customer_id = p.customer_id and k.matched_film_id = x.film_id)
              then 1 else 0 end as keyword_match,
         case when x.film_overall_performance <= 10 then 1 else 0 end as top_ten_overall_match
  from profile p
  cross join rankings x
  join {_FC} fc on fc.film_id = x.film_id
  where not exists (select 1 from history h
                    where h.customer_id = p.customer_id and h.film_id = x.film_id)
),
scored as (
  select *, category_match + actor_match + keyword_match + top_ten_overall_match as overall_score
  from candidates
  where category_match + actor_match + keyword_match + top_ten_overall_match > 0
)"""

RENTAL_HISTORY_SQL = f"with {_HISTORY} select * from history"
FILM_TOKENS_SQL = f"with {_HISTORY} select * from tokens"
SIMILAR_FILMS_SQL = f"with {_HISTORY} select * from similar_pairs"
SIMILAR_CATALOGUE_FILMS_SQL = """
with words as (
  select distinct group_film_id as film_id, word
  from (select group_film_id, unnest(string_split(lower(description), ' ')) as word
        from group_film where description <> '') w
  where word not in ('a', 'an', 'and', 'in', 'the', 'of', 'who')
)
select a.film_id, b.film_id as matched_film_id, count(*) as word_matches
from words a join words b on a.word = b.word and a.film_id <> b.film_id
group by 1, 2
having count(*) >= 6
"""
FAVOURITE_CATEGORY_SQL = f"with {_HISTORY} select * from fav_category"
FAVOURITE_ACTOR_SQL = f"with {_HISTORY} select * from fav_actor"
CUSTOMER_TASTE_PROFILE_SQL = f"with {_HISTORY} select * from profile"
FILM_TOTALS_SQL = f"with {_HISTORY} select * from film_totals"
FILM_METRIC_RANKS_SQL = f"with {_HISTORY} select * from metric_ranks"
FILM_RANKINGS_SQL = f"with {_HISTORY} select * from rankings"
TOP_TEN_OVERALL_FILMS_SQL = f"with {_HISTORY} select * from rankings where film_overall_performance <= 10"
KEYWORD_CANDIDATES_SQL = f"with {_HISTORY} select * from keyword"
RECOMMENDATION_CANDIDATES_SQL = f"""with {_HISTORY}
select customer_id, film_id, category_id, top_category, top_actor, film_overall_performance,
       film_performance_weighted_avg_rank
from scored
"""
RECOMMENDATION_SCORES_SQL = f"""with {_HISTORY}
select customer_id, film_id, category_id, category_match, actor_match, keyword_match,
       top_ten_overall_match, overall_score
from scored
"""


def recommendations_sql(weights: tuple[int, int, int, int] = (1, 1, 1, 1),
                        distinct_films: bool = False) -> str:
    """Top-ten JSON recommendations ranked over the complete candidate set."""
    wc, wa, wk, wt = weights
    score = (f"{wc} * category_match + {wa} * actor_match + {wk} * keyword_match"
             f" + {wt} * top_ten_overall_match")
    if distinct_films:
        rows = f"""(select * from (
            select *, {score} as w_score,
                   row_number() over (partition by customer_id, film_id
                                      order by {score} desc, category_id) as best
            from scored) b where best = 1)"""
        order = "w_score desc, film_performance_weighted_avg_rank, film_id"
    else:
        rows = f"(select *, {score} as w_score from scored)"
        order = "w_score desc, film_performance_weighted_avg_rank, film_id, category_id"
    return f"""with {_HISTORY},
ranked as (
  select customer_id, film_id, row_number() over (partition by customer_id order by {order}) as pos
  from {rows} s
)
select customer_id,
  to_json(list({{'film_id': film_id, 'recommendation_position': pos}} order by pos))::varchar
    as recommendations
from ranked where pos <= 10
group by 1
"""


FILM_RECOMMENDATIONS_SQL = recommendations_sql()
FILM_RECOMMENDATIONS_DISTINCT_FILMS_SQL = recommendations_sql(distinct_films=True)
FILM_RECOMMENDATIONS_WEIGHTED_SQL = recommendations_sql(weights=(3, 2, 2, 1))

RECOMMENDATIONS_QUALITY_CHECKS_SQL = f"""with recs as ({FILM_RECOMMENDATIONS_SQL})
select 'column_set' as check_name, '*' as column_name, 0::bigint as failing_rows, true as passed
union all
select 'not_null', 'customer_id', count(*) filter (where customer_id is null),
       count(*) filter (where customer_id is null) = 0 from recs
union all
select 'not_null', 'recommendations', count(*) filter (where recommendations is null),
       count(*) filter (where recommendations is null) = 0 from recs
union all
select 'unique', 'customer_id', coalesce(sum(n), 0)::bigint, coalesce(sum(n), 0) = 0
from (select customer_id, count(*) as n from recs where customer_id is not null
      group by 1 having count(*) > 1) d
"""

SIMILAR_FILM_CLUSTERS_SQL = f"""with recursive {_HISTORY},
reach(a, b) as (
  select film_id, matched_film_id from similar_pairs
  union
  select reach.a, s.matched_film_id from reach join similar_pairs s on reach.b = s.film_id
)
select a as film_id, min(b) as cluster_id, count(distinct b) as cluster_size
from reach group by 1
"""

CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{f.name}' as column_name, "
    f"count(*) filter (where \"{f.name}\" is null) as null_rows from {t}"
    for t in SOURCE_TABLES for f in SCHEMAS[t].fields)

CHECK_UNIQUE_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, cast(\"{SCHEMAS[t].fields[0].name}\" as bigint) as key_value, "
    f"count(*) as occurrences from {t} where \"{SCHEMAS[t].fields[0].name}\" is not null "
    f"group by 2 having count(*) > 1"
    for t in SOURCE_TABLES)

_LINK_RULES = {
    "rental": ["inventory_id not in (select inventory_id from inventory)",
               "customer_id not in (select customer_id from renter)"],
    "inventory": ["film_id not in (select film_id from film)"],
    "payment": ["rental_id is not null and rental_id not in (select rental_id from rental"
                " where rental_id is not null)"],
    "film_category": ["film_id not in (select film_id from film)"],
    "film_actor": ["film_id not in (select film_id from film)"],
}


def _ingest_row(t: str) -> str:
    from rentalens.sources.schemas import NEVER_NULL
    bad = [f'"{c}" is null' for c in NEVER_NULL[t]] + _LINK_RULES.get(t, [])
    keys = ", ".join(COPY_KEYS[t])
    return (f"select '{t}' as table_name, (select count(*) from {t}) as rows_read, "
            f"(select count(*) from {t}) - (select count(*) from (select distinct {keys} from {t}) k)"
            f" as rows_repeated, "
            f"(select count(*) from (select distinct * from {t}) d where {' or '.join(bad)})"
            f" as rows_quarantined, "
            f"(select count(*) from (select distinct * from {t}) d where not ({' or '.join(bad)}))"
            f" as rows_kept")


SOURCE_INGEST_SQL = "\nunion all\n".join(_ingest_row(t) for t in SOURCE_TABLES)

RECOMMENDATION_MART_SQL = FILM_RECOMMENDATIONS_SQL
TOP_FILMS_BY_CATEGORY_STREAM_SQL = TOP_FILMS_BY_CATEGORY_SQL
STORE_MONTHLY_VALUE_STREAM_SQL = STORE_MONTHLY_VALUE_SQL

FILMS_RENTED_BY_SAME_CUSTOMERS_SQL = f"""
with rented as (
  select distinct r.customer_id, i.film_id
  from {_R} r join renter c on r.customer_id = c.customer_id
  join inventory i on r.inventory_id = i.inventory_id join film f on i.film_id = f.film_id
),
sizes as (select film_id, count(*) as n from rented group by 1),
pairs as (
  select a.film_id, b.film_id as matched_film_id, count(*) as shared_customers
  from rented a join rented b on a.customer_id = b.customer_id and a.film_id != b.film_id
  group by 1, 2
),
scored as (
  select p.*, p.shared_customers::double / (x.n + y.n - p.shared_customers) as overlap
  from pairs p join sizes x on p.film_id = x.film_id join sizes y on p.matched_film_id = y.film_id
),
ranked as (
  select *, row_number() over (partition by film_id
    order by overlap desc, shared_customers desc, matched_film_id) as position
  from scored
)
select film_id, position, matched_film_id, shared_customers, overlap from ranked where position <= 10
"""

COHORT_RETENTION_SQL = f"""
with r as (
  select rental_id, customer_id, date_trunc('month', rental_date) as month
  from {_R} where customer_id in (select customer_id from renter)
),
c as (select customer_id, min(month) as cohort_month from r group by 1),
paid as (select rental_id, sum(amount) as amount from {_P} group by 1),
sizes as (select cohort_month, count(*) as n from c group by 1)
select cast(c.cohort_month as timestamp) as cohort_month,
       datediff('month', c.cohort_month, r.month) as months_since,
       any_value(s.n) as cohort_customers, count(distinct r.customer_id) as active_customers,
       cast(sum(p.amount) as decimal(15,2)) as revenue
from r join c on r.customer_id = c.customer_id join sizes s on s.cohort_month = c.cohort_month
left join paid p on p.rental_id = r.rental_id
group by 1, 2
"""

REVENUE_RECONCILIATION_SQL = f"""
select cast(date_trunc('month', p.payment_date) as timestamp) as payment_month,
       case when p.rental_id is null then 'no_rental' when r.rental_id is null then 'unknown_rental'
            when r.customer_id not in (select customer_id from renter) then 'unknown_customer'
            when r.inventory_id not in (select inventory_id from inventory) then 'unknown_copy'
            else 'counted' end as outcome,
       count(*) as payments, cast(sum(p.amount) as decimal(15,2)) as amount
from {_P} p left join {_R} r on p.rental_id = r.rental_id
group by 1, 2
"""

RENTAL_PAYMENTS_STREAM_SQL = f"""
select r.rental_id, r.customer_id, count(p.payment_id) as payments,
       cast(sum(p.amount) as decimal(15,2)) as amount_paid, max(p.payment_date) as last_payment_date
from {_R} r left join {_P} p on r.rental_id = p.rental_id
group by 1, 2
"""

REVENUE_SUMMARY_SQL = f"""
with r as (
  select r.rental_id, r.customer_id, c.store_id, i.film_id,
         cast(date_trunc('month', r.rental_date) as timestamp) as rental_month,
         (select sum(amount) from {_P} p where p.rental_id = r.rental_id) as amount
  from {_R} r join renter c on r.customer_id = c.customer_id
  left join inventory i on r.inventory_id = i.inventory_id
),
x as (
  select r.*, null as category_id from r
  union all select r.*, fc.category_id from r join {_FC} fc on r.film_id = fc.film_id
)
select store_id, category_id, rental_month, count(*) as rentals,
       count(distinct customer_id) as customers, cast(sum(amount) as decimal(15,2)) as revenue
from x group by grouping sets ((store_id, category_id, rental_month), (category_id, rental_month),
                               (store_id, category_id), (category_id))
"""

MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
with k as (
  select customer_id, lower(trim(first_name, ' ')) as a, lower(trim(last_name, ' ')) as b,
         coalesce(nullif(lower(trim(email, ' ')), ''), customer_id::varchar) as e
  from renter
)
select k.customer_id, min(customer_id) over w as kept_customer_id, count(*) over w as accounts,
       (select count(*) from {_R} r where r.customer_id = k.customer_id) as rentals
from k window w as (partition by a, b, e)
"""

# Every event of a film in a shop, and how many copies are out from it until the next one.
FILM_STOCKOUTS_SQL = f"""
with fin as (select max(rental_date) as t from rental),
x as (select distinct inventory_id, rental_date, return_date from {_R} r),
r as (
  select x.inventory_id, x.rental_date as a,
         least(coalesce(any_value(x.return_date), min(n.rental_date), any_value(fin.t)),
               any_value(fin.t)) as b
  from x cross join fin left join x n on n.inventory_id = x.inventory_id
       and n.rental_date > x.rental_date
  group by x.inventory_id, x.rental_date, x.return_date
),
e as (select distinct i.store_id, i.film_id, unnest([r.a, r.b]) as t
      from r join inventory i using (inventory_id) where r.b > r.a),
levels as (
  select e.store_id, e.film_id, e.t, count(distinct r.inventory_id) as n
  from e join inventory i on i.store_id = e.store_id and i.film_id = e.film_id
  left join r on r.inventory_id = i.inventory_id and r.a <= e.t and r.b > e.t
  group by 1, 2, 3
),
own as (select store_id, film_id, count(*) as copies from inventory group by 1, 2),
s as (
  select own.*, n, t, lead(t) over w as until, lag(n) over w as before
  from own left join levels using (store_id, film_id)
  window w as (partition by store_id, film_id order by t)
)
select store_id, film_id, any_value(copies) as copies, coalesce(max(n), 0) as most_out,
       count(*) filter (n = copies and before is distinct from copies) as times_sold_out,
       coalesce(sum(epoch_us(until) - epoch_us(t)) filter (n = copies), 0) / 86400000000.0
         as days_sold_out
from s group by 1, 2
"""
