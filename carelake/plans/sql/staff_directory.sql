-- Directory of non-deleted internal users with dashboard role and access flags.
SELECT u.id, u.full_name AS name, u.email, u.phone_number AS phone, u.role,
       CASE WHEN u.role IN ('super_admin', 'admin', 'soporte_tecnico', 'oficial_privacidad') THEN 'Admin'
            WHEN u.role IN ('doctor', 'auditor_medico') THEN 'Doctor'
            WHEN u.role IN ('marketing', 'gerente_cuenta') THEN 'Sales' ELSE 'Guardian' END AS dashboard_role,
       u.status, u.is_active, u.dashboard_access, coalesce(u.password_hash <> '', false) AS has_password,
       u.must_change_password, u.id_number, CAST(NULL AS VARCHAR) AS license_id, CAST(NULL AS VARCHAR) AS specialty,
       u.created_at, u.last_login_at
FROM users u
WHERE u.deleted_at IS NULL AND u.role <> 'guardian'
