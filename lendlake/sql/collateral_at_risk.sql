-- Accounts on $run_date whose debt exceeds 0.8 of their collateral in a pool.
select s.blockchain, s.pool, s."user", sum(greatest(coalesce(supply_balance_usd, 0), 0)) as collateral_usd,
    sum(greatest(coalesce(borrow_balance_usd, 0), 0)) as debt_usd,
    sum(greatest(coalesce(borrow_balance_usd, 0), 0)) / nullif(sum(greatest(coalesce(supply_balance_usd, 0), 0)), 0) as debt_share,
    least(sum(greatest(coalesce(supply_balance_usd, 0), 0) / greatest(coalesce(i.liquidation_mantissa, 1), 1)),
          sum(greatest(coalesce(borrow_balance_usd, 0), 0))) as repayable_usd
from daily_user_stats s
left join daily_market_info i on i.blockchain = s.blockchain and i.vtoken_address = s.vtoken_address and i.day = s.day
where s.day = $run_date
group by s.blockchain, s.pool, s."user"
having round(sum(greatest(coalesce(borrow_balance_usd, 0), 0)) - 0.8 * sum(greatest(coalesce(supply_balance_usd, 0), 0)), 3) > 0
