"""Score-based promotions: rules, the monthly coupon cap, experiments, and audits of issued actions."""
