-- Borrower fees by day up to $run_date, from balances, rates, prices and reserve factors by day.
with opening as (
    select o.chain, o.contract_address, o.borrower, max(o.day) as day, max(o.account_borrows) / pow(10, m.underlying_token_decimals) as debt
    from opening_debts o join market_dimension m on m.blockchain = o.chain and m.vtoken_address = o.contract_address
    group by o.chain, o.contract_address, o.borrower, m.underlying_token_decimals
), rates as (
    select blockchain as chain, vtoken_address as contract_address, day, borrow_rate from market_rates_daily where borrow_rate is not null and day <= $run_date
), borrowers as (
    select chain, contract_address, borrower from opening
    union select blockchain, vtoken_address, "user" from user_borrow_balances where "user" is not null
), owed as (
    select b.chain, b.contract_address, b.borrower, r.day, r.borrow_rate,
        (select {'known': true, 'debt': last(u.borrow_balance order by u.day)} from user_borrow_balances u
         where u.blockchain = b.chain and u.vtoken_address = b.contract_address and u."user" = b.borrower and u.day < r.day having count(*) > 0) as last,
        (select max(o.debt) from opening o
         where o.chain = b.chain and o.contract_address = b.contract_address and o.borrower = b.borrower and o.day < r.day) as before
    from borrowers b join rates r using (chain, contract_address)
), interest as (
    select chain, contract_address, borrower, day, coalesce(case when last is null then before else last.debt end, 0) * borrow_rate as interest_paid from owed
), liquidated as (
    select l.chain, l.vtoken_address as contract_address, l.borrower, l.evt_block_date as day, sum(l.liquidation_protocol_fee_usd) as fee
    from liquidations l join market_dimension m on m.blockchain = l.chain and m.vtoken_address = l.vtoken_address
    where l.evt_block_date <= $run_date group by all
), daily as (
    select chain, contract_address, borrower, day, coalesce(interest_paid, 0) as interest_paid, coalesce(fee, 0) as liquidation_fee_usd
    from interest full join liquidated using (chain, contract_address, borrower, day)
    where coalesce(interest_paid, 0) <> 0 or coalesce(fee, 0) <> 0
)
select d.chain, d.contract_address, d.borrower, d.day, d.interest_paid, d.interest_paid * p.price as interest_paid_usd,
    d.interest_paid * p.price * f.reserve_factor as reserve_fee_usd, d.liquidation_fee_usd
from daily d
left join daily_prices p on p.blockchain = d.chain and p.vtoken_address = d.contract_address and p.day = d.day
left join reserve_factor_history f on f.blockchain = d.chain and f.vtoken_address = d.contract_address
    and f.day <= d.day and (f.next_update_day is null or d.day < f.next_update_day)
