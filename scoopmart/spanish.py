"""Spanish name mappings for the source CSV files and the dashboard."""

from __future__ import annotations

from scoopmart.plans.publishing import NameMapping
from scoopmart.sources.csv_files import CsvLayout

# File names and column headers of the six source CSV files.
CSV_LAYOUT = CsvLayout(
    file_names={
        "products": "Dim_Productos_y_Sabores.csv",
        "customers": "Dim_Clientes_y_Segmentos.csv",
        "tickets": "Ventas.csv",
        "ticket_lines": "Detalle_ventas.csv",
        "shifts": "Operaciones_y_Personal.csv",
        "daily_context": "Variables_Externas.csv",
    },
    headers={
        "product_id": "ID_Producto",
        "category": "Categoria",
        "unit_cost": "costo_prod_lt",
        "list_price": "precio_sug",
        "ingredients": "ingredientes",
        "customer_id": "ID_Cliente",
        "name": "Nombre",
        "business_type": "Giro",
        "segment": "Segmento",
        "purchase_frequency": "frecuencia_compra",
        "declared_avg_ticket": "ticket_prom",
        "favorite_flavor": "sabor_preferido",
        "location": "ubicacion",
        "ticket_id": "ID_Ticket",
        "ts": "Timestamp",
        "flavor_id": "ID_Sabor",
        "quantity": "Cantidad",
        "unit_price": "Precio_Unitario",
        "channel": "Tipo_Venta",
        "day": "Fecha",
        "shift": "Turno",
        "staff": "Num_empleados",
        "hourly_cost": "costo_hora",
        "temperature": "Temperatura",
        "precipitation": "Precipitacion",
        "holiday": "Eventos_Festivos_Locales",
    },
)

# Collection, field and label names used by the dashboard. Source columns keep their CSV headers.
DASHBOARD_NAMING = NameMapping(
    collections={
        "enrich_tickets": "ventas_completas",
        "product_catalog": "catalogo_productos",
        "customer_profiles": "clientes_perfil",
        "period_sales": "kpi_ventas_temporales",
        "hourly_traffic": "kpi_horarios_afluencia",
        "product_performance": "kpi_productos_sabores",
        "segment_performance": "kpi_segmentacion",
        "payment_mix": "kpi_metodos_pago",
        "wholesale_report": "kpi_mayoreo",
        "shift_load": "kpi_operaciones_personal",
        "basket_report": "kpi_ticket_composicion",
        "forecast_sales": "predicciones_ventas",
        "production_plan": "predicciones_produccion",
    },
    fields={
        **{column: header.lower() for column, header in CSV_LAYOUT.headers.items()},
        "kind": "tipo",
        "period": "periodo",
        "year": "anio",
        "month": "mes",
        "month_name": "mes_nombre",
        "week": "semana",
        "weekday": "dia_semana",
        "weekday_name": "dia_nombre",
        "hour": "hora",
        "flavor": "sabor",
        "revenue": "ingresos_totales",
        "tickets": "num_tickets",
        "avg_ticket": "ticket_prom",
        "unique_customers": "clientes_unicos",
        "total_spent": "total_gastado",
        "units": "unidades_vendidas",
        "gross_margin": "margen_bruto",
        "sales_rank": "ranking_ventas",
    },
    fields_in={
        "enrich_tickets": {
            "line_count": "num_productos",
            "customer_name": "cliente_nombre",
            "customer_segment": "cliente_segmento",
            "customer_business_type": "cliente_giro",
            "customer_declared_avg_ticket": "cliente_ticket_prom",
            "customer_favorite_flavor": "cliente_sabor_preferido",
            "customer_purchase_frequency": "cliente_frecuencia",
            "customer_location": "cliente_ubicacion",
        },
        "product_catalog": {
            "margin_ratio": "rentabilidad_pct",
            "unit_margin": "margen_bruto",
        },
        "customer_profiles": {
            "summary": "resumen",
            "purchases": "num_compras",
            "avg_ticket": "ticket_real",
            "last_order_ts": "ultimo_pedido",
            "first_order_ts": "primer_pedido",
        },
        "period_sales": {"revenue": "total_ventas"},
        "hourly_traffic": {
            "tickets": "total_tickets",
            "revenue": "total_ingresos",
            "traffic_class": "clasificacion",
        },
        "product_performance": {
            "cost": "costo_total",
            "margin_ratio": "rentabilidad_lt",
            "avg_price": "precio_prom",
        },
        "segment_performance": {
            "revenue": "total_ingresos",
            "registered_customers": "num_clientes",
            "revenue_pct": "pct_ingresos",
            "declared_avg_ticket": "ticket_prom_perfil",
        },
        "payment_mix": {
            "payment_method": "metodo",
            "revenue": "monto_total",
            "tickets": "num_transacciones",
            "tickets_pct": "pct_transacciones",
            "revenue_pct": "pct_monto",
            "fee_rate": "comision_pct",
            "fee_cost": "costo_comision_total",
        },
        "wholesale_report": {
            "rank": "ranking",
            "avg_quantity": "cantidad_prom",
            "orders": "num_pedidos",
        },
        "shift_load": {
            "start_hour": "hora_inicio",
            "end_hour": "hora_fin",
            "shift_cost": "costo_turno",
            "avg_shift_tickets": "avg_tickets_turno",
            "tickets_per_staff": "tickets_por_empleado",
        },
        "basket_report": {
            "avg_lines": "lineas_prom",
            "avg_units": "unidades_prom",
            "median_ticket": "ticket_mediana",
            "p25_ticket": "ticket_p25",
            "p75_ticket": "ticket_p75",
            "max_ticket": "ticket_max",
            "line_count": "num_lineas",
            "tickets_pct": "pct_tickets",
        },
        "forecast_sales": {
            "revenue": "total_ventas",
            "days_in_month": "dias_mes",
            "daily_revenue": "ventas_diarias_estimadas",
            "daily_tickets": "tickets_diarios_estimados",
            "r2": "r2_modelo",
        },
        "production_plan": {
            "daily_units": "unidades_dia_sugeridas",
            "basis": "base_calculo",
            "daily_tickets": "tickets_dia_estimados",
            "avg_units": "unidades_prom_ticket",
        },
    },
    labels={
        "kind": {
            "monthly": "mensual",
            "weekly": "semanal",
            "by_product": "por_producto",
            "by_customer": "por_cliente",
            "overall": "resumen_global",
            "by_line_count": "distribucion_lineas",
            "by_segment": "por_segmento",
        },
        "traffic_class": {
            "peak": "Hora pico",
            "normal": "Hora normal",
            "low": "Hora baja",
        },
    },
)
