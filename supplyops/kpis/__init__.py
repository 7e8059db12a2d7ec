"""KPI definitions, the four daily KPI tables, and evaluation of KPIs against their targets."""
