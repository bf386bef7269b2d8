"""Explicit schemas for the raw extracts. Schema inference is never used.

Child tables are nested as arrays in the parent row, and subtypes as structs that are null for rows
of other subtypes. All non-key columns are nullable, and any foreign key may be orphaned. The first
column of each table identifies its rows in reports.
"""

SCHEMAS = {
    # All small lookup tables, one row per (campo, codigo); also levy brackets and shift times.
    "catalogo": """
        campo string, codigo bigint, nombre string,
        desde decimal(18,2), hasta decimal(18,2), porcentaje decimal(5,2),
        hora_inicio string, hora_fin string
    """,
    # Customers, including patients, landlords, suppliers and consulting clients.
    "cliente": """
        nro_cliente bigint, numrun bigint, dvrun string,
        pnombre string, snombre string, appaterno string, apmaterno string,
        sexo string, fecha_nacimiento date, fecha_inscripcion date,
        direccion string, codcomuna bigint, id_region bigint,
        telefono bigint, celular bigint, mail string,
        cod_tipo_cliente bigint, cod_prof_ofic bigint,
        renta decimal(18,2), credito decimal(18,2), saldo decimal(18,2), estado string,
        empresa struct<nombre string, fecha_inicio_actividades date, iva_declarado decimal(18,2)>,
        propiedades array<struct<
            nro_propiedad bigint, id_tipo_propiedad bigint,
            valor_arriendo decimal(18,2), superficie decimal(10,2)
        >>
    """,
    # Loans.
    "credito_cliente": """
        nro_solic_credito bigint, nro_cliente bigint, cod_credito bigint,
        fecha_solic_cred date, monto_solicitado decimal(18,2)
    """,
    # Loan installments. Rows with the same (nro_solic_credito, nro_cuota) are duplicates.
    "cuota_credito": """
        nro_solic_credito bigint, nro_cuota bigint,
        fecha_venc_cuota date, valor_cuota decimal(18,2),
        fecha_pago_cuota date, monto_pagado decimal(18,2), saldo_por_pagar decimal(18,2),
        cod_forma_pago bigint
    """,
    # Requests for rewards and deferrals.
    "solicitud_cliente": """
        id_solicitud bigint, tipo string, fecha_registro timestamp_ntz, nombre string,
        nro_cliente bigint, nro_solic_credito bigint, cuotas_postergar bigint
    """,
    # Cards.
    "tarjeta_cliente": """
        nro_tarjeta bigint, numrun bigint,
        cupo_disponible_compra decimal(18,2), cupo_anio_pasado decimal(18,2)
    """,
    # Card transactions. Rows with the same (nro_tarjeta, nro_transaccion) are duplicates.
    "transaccion_tarjeta": """
        nro_tarjeta bigint, nro_transaccion bigint, fecha_transaccion date,
        cod_tptran_tarjeta bigint,
        monto_transaccion decimal(18,2), monto_total_transaccion decimal(18,2),
        fecha_registro timestamp_ntz
    """,
    # All employees.
    "empleado": """
        id_emp bigint, numrun_emp bigint, dvrun_emp string,
        pnombre string, snombre string, appaterno string, apmaterno string,
        fecha_nac date, fecha_contrato date,
        sueldo_base decimal(18,2), bono_jefatura decimal(18,2), activo string,
        id_supervisor bigint, id_estado_civil bigint, id_categoria_emp bigint,
        id_sucursal bigint, codcomuna bigint, id_afp bigint, id_salud bigint, id_turno bigint,
        medico struct<uni_id bigint, esp_id bigint>,
        vendedor struct<comision decimal(5,4)>,
        profesional struct<id_profesion bigint, porcentaje_comision decimal(5,2)>,
        contratos array<struct<id_tipo_contrato bigint>>,
        cargas array<bigint>,
        historial_civil array<struct<id_estado_civil bigint, fecha_termino date>>,
        idiomas array<struct<id_idioma bigint, id_dominio bigint>>
    """,
    # Clinic visits, each with its payment. Rows with the same ate_id are duplicates.
    "atencion": """
        ate_id bigint, pac_run bigint, med_run bigint, esp_id bigint,
        fecha_atencion timestamp_ntz, tipo_atencion string, diagnostico string,
        monto decimal(18,2), fecha_venc_pago date, fecha_pago date, tipo_pago string
    """,
    # Shop products.
    "producto": """
        id_producto bigint, codproducto string, nombre_producto string,
        id_marca bigint, id_categoria bigint, id_proveedor bigint, procedencia string,
        valorcompradolar decimal(18,2), precio_unitario decimal(18,2),
        stock_actual bigint, stock_minimo bigint
    """,
    # Sales. A correction is a new row with a higher revision of the same folio.
    "venta": """
        folio bigint, revision bigint, id_venta bigint, fecha_venta date, rutcliente string,
        id_emp bigint, codpago bigint, total decimal(18,2), valor_comision decimal(18,2),
        detalle array<struct<
            codproducto string, cantidad bigint,
            precio_unitario decimal(18,2), subtotal decimal(18,2)
        >>,
        fecha_registro timestamp_ntz
    """,
    # Consulting engagements, one row per adviser.
    "asesoria": """
        id_asesoria bigint, id_empresa bigint, id_emp bigint, fecha_termino date, estado string
    """,
    # Laboratory exams. In this table and those below, nro_fila increases in insertion order, and
    # rows with the same nro_fila are duplicates.
    "examen_laboratorio": """
        nro_fila bigint, codigo string, nombre string,
        tipo_muestra string, condiciones_preparacion string
    """,
    # Exams requested at clinic visits.
    "solicitud_examen": """
        nro_fila bigint, ate_id bigint, examen_codigo string,
        fecha_solicitud date, fecha_resultado date, resultados string
    """,
    # Plants, machine types, machines and shift assignments; tabla is the discriminator column.
    "maestro_planta": """
        nro_fila bigint, tabla string, id_planta bigint, id_tipo_maquina bigint, id_maquina bigint,
        id_asignacion bigint, nombre string, descripcion string,
        codcomuna bigint, id_emp bigint, id_turno bigint
    """,
    # Maintenance orders.
    "orden_mantencion": "nro_fila bigint, id_orden bigint, fecha_orden date, id_maquina bigint",
}
